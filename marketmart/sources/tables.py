"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so an interrupted job loses data and a job cannot
overwrite a table that it reads. Here each write goes to a new staging directory (a *draft*) and is
committed by a numbered manifest file. Writes never delete data. Concurrent writers are unsupported.

A *piece* is the data directory produced by one write for one date partition (a *period*).
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from marketmart.operators.spread import scanned_bytes
from marketmart.runtime import create_local_df
from marketmart.schemas import Schema, to_ddl
from marketmart.sources import files

UNDATED = "undated"
# Lengths of the ISO date prefixes used as partition values.
YEAR, MONTH, DAY = 4, 7, 10
MAX_PIECES = 64
BULK_BYTES = 16 * 2**20
MAX_FILES_PER_TASK = 64


@dataclass(frozen=True)
class Periods:
    """Partitioning by the year, month or day of a column.

    With ``rebalance``, rows are shuffled before writing to produce full-sized files and split
    large partitions across tasks. Disable it for writes that cover few partitions.
    """

    column: str
    length: int
    rebalance: bool = True

    def of_rows(self) -> Column:
        prefix = col(self.column).cast("string").substr(1, self.length)
        return coalesce(prefix, lit(UNDATED))

    def of_day(self, day: date) -> str:
        return day.isoformat()[: self.length]


class SourceOffset(NamedTuple):
    """A table's position in its source: a stream's micro-batch ID or another table's version."""

    source: str
    number: int


@dataclass(frozen=True)
class Version:
    """A table snapshot: its data directories by partition and the last committed source offset."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    offset: SourceOffset | None = None


@dataclass(frozen=True)
class Table:
    """A table with a fixed schema at a path. A table that was never written reads as empty.

    ``drafts`` tracks the staging directories written by this process.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partitioning: Periods | None = None
    drafts: set[str] = field(default_factory=set, repr=False, compare=False)
    companions: dict[str, "Table"] = field(
        default_factory=dict, repr=False, compare=False
    )

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def companion(self, name: str, schema: Schema) -> "Table":
        """Return a small metadata table stored under this table's directory."""
        return self.companions.setdefault(
            name, Table(self.spark, f"{self.path}/{name}", schema)
        )

    def offset_now(self) -> SourceOffset:
        """Return the current version as an offset, which companion tables record once in sync."""
        return SourceOffset(self.name, self.version().number)

    def exists(self) -> bool:
        return not (self._lacks(0) and self._lacks(1))

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._point_to(Version())

    def version(self) -> Version:
        # Manifests are numbered consecutively, so exponential search avoids listing them all.
        upper_bound = next(2**power for power in count() if self._lacks(2**power))
        latest_version = bisect_left(range(1, upper_bound), True, key=self._lacks)
        if latest_version == 0:
            return Version()
        manifest = json.loads(
            files.read_text(self.spark, self._pointer(latest_version))
        )
        if manifest["schema"] != self.schema:
            raise ValueError(f"the table at {self.path} was created with other columns")
        offset = manifest.get("offset")
        return Version(
            latest_version, manifest["folders"], offset and SourceOffset(*offset)
        )

    def folders(self, periods: Iterable[str] | None = None) -> list[str]:
        """Return the current data directories, relative to the table's path."""
        dirs_by_period = self.version().folders
        selected = dirs_by_period if periods is None else periods
        return [
            data_dir
            for period in selected
            for data_dir in dirs_by_period.get(period, [])
        ]

    def read(self, periods: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of all or selected partitions. Later writes don't affect the result."""
        return self.read_pieces(self.folders(periods))

    def read_pieces(self, data_dirs: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{data_dir}" for data_dir in data_dirs]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            *paths, recursiveFileLookup=True
        )

    def periods(self, first: date = date.min, last: date = date.max) -> list[str]:
        """Return the existing partitions that overlap a date range, oldest first."""
        lower = self.partitioning.of_day(first)
        upper = self.partitioning.of_day(last)
        return sorted(
            period for period in self.version().folders if lower <= period <= upper
        )

    def periods_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in ``df``, at most one per calendar day."""
        if self.partitioning is None:
            return [UNDATED]
        periods_df = df.select(self.partitioning.of_rows()).distinct()
        return [period for (period,) in periods_df.collect()]

    def for_bulk(self, source: DataFrame) -> "Table":
        """Return this table tuned for a write with roughly the size and partitions of ``source``.

        Rebalancing adds a full shuffle, so large writes skip it and each task writes one file per
        partition, unless there are so many partitions that this would produce tiny files.
        """
        if not self.partitioning or not is_large_input(source):
            return self
        if len(self.periods_of(source)) > MAX_FILES_PER_TASK:
            return self
        return replace(self, partitioning=replace(self.partitioning, rebalance=False))

    def replace(self, df: DataFrame, offset: SourceOffset | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self.publish(self.write_draft(df), offset=offset)

    def append(self, df: DataFrame, offset: SourceOffset | None = None) -> None:
        self.replace_pieces(df, [], offset)

    def replace_periods(
        self, df: DataFrame, periods: Iterable[str], offset: SourceOffset | None = None
    ) -> None:
        self.replace_pieces(df, self.folders(periods), offset)

    def replace_pieces(
        self,
        df: DataFrame,
        data_dirs: Iterable[str],
        offset: SourceOffset | None = None,
    ) -> None:
        """Replace ``data_dirs`` with ``df``. Other data is rewritten only to compact a partition.

        The write is a no-op if its offset is already committed, and fails if its source differs.
        """
        current = self.version()
        replaced_dirs = set(data_dirs)
        if offset and current.offset:
            if offset.source != current.offset.source:
                raise ValueError(
                    f"the table at {self.path} was filled from another checkpoint; "
                    "restore that checkpoint or start a new warehouse"
                )
            if offset.number <= current.offset.number:
                return
        retained_dirs = [set(dirs) - replaced_dirs for dirs in current.folders.values()]
        if to_compact := [
            d for dirs in retained_dirs if len(dirs) >= MAX_PIECES for d in dirs
        ]:
            df = self.read_pieces(to_compact).unionByName(df.select(*self.schema))
        self.publish(self.write_draft(df), [*replaced_dirs, *to_compact], offset)

    def draft_folder(self) -> str:
        """Allocate a staging directory name for uncommitted data, relative to the table's path."""
        staging_dir = f"data/{uuid.uuid4().hex[:16]}"
        self.drafts.add(staging_dir)
        return staging_dir

    def publish(
        self,
        staging_dir: str,
        to_replace: Iterable[str] | None = None,
        offset: SourceOffset | None = None,
    ) -> None:
        """Commit a staged write, replacing the given data directories (all of them by default)."""
        current = self.version()
        replaced_dirs = set(self.folders() if to_replace is None else to_replace)
        existing_dirs = [
            (period, d) for period, dirs in current.folders.items() for d in dirs
        ]
        dirs_by_period: dict[str, list[str]] = {}
        for period, data_dir in (*existing_dirs, *self.pieces_of(staging_dir).items()):
            if data_dir not in replaced_dirs:
                dirs_by_period.setdefault(period, []).append(data_dir)
        self._point_to(
            Version(current.number + 1, dirs_by_period, offset or current.offset)
        )

    def pieces_of(self, staging_dir: str) -> dict[str, str]:
        """Map each partition of a staged write to its data directory."""
        names = files.list_names(self.spark, f"{self.path}/{staging_dir}")
        if self.partitioning is None:
            return {UNDATED: staging_dir} if names else {}
        return {
            name.removeprefix("period="): f"{staging_dir}/{name}"
            for name in names
            if name.startswith("period=")
        }

    def unused_folders(self) -> list[str]:
        """Return the paths of all superseded and uncommitted writes, from any process."""
        return self._unused(
            f"data/{n}" for n in files.list_names(self.spark, f"{self.path}/data")
        )

    def free_superseded(self) -> None:
        """Delete unreferenced data written by this process. DataFrames read earlier may break."""
        for path in self._unused(self.drafts):
            files.remove_owned_folder(self.spark, path)
        self.drafts.intersection_update(map(_get_staging_dir, self.folders()))
        for companion in self.companions.values():
            companion.free_superseded()

    def _unused(self, staging_dirs: Iterable[str]) -> list[str]:
        active_dirs = set(self.folders())
        active_by_staging_dir = {
            _get_staging_dir(data_dir): data_dir for data_dir in active_dirs
        }
        unused_dirs = []
        for staging_dir in staging_dirs:
            if staging_dir not in active_by_staging_dir:
                unused_dirs.append(staging_dir)
            elif staging_dir not in active_dirs:
                siblings = self.pieces_of(
                    active_by_staging_dir[staging_dir].rpartition("/")[0]
                ).values()
                unused_dirs += [
                    data_dir for data_dir in siblings if data_dir not in active_dirs
                ]
        return [f"{self.path}/{directory}" for directory in unused_dirs]

    def write_draft(self, df: DataFrame) -> str:
        df = df.selectExpr(
            *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in self.schema.items())
        )
        writer = df.write
        if self.partitioning:
            df = df.withColumn("period", self.partitioning.of_rows())
            if self.partitioning.rebalance:
                df = df.hint("rebalance", "period")
            # Spark omits this sort while a load enables concurrent writers, but needs it afterward.
            writer = df.sortWithinPartitions("period").write.partitionBy("period")
        staging_dir = self.draft_folder()
        writer.parquet(f"{self.path}/{staging_dir}", compression="zstd")
        return staging_dir

    def _pointer(self, version_number: int) -> str:
        return f"{self.path}/_versions/{version_number:010d}.json"

    def _lacks(self, version_number: int) -> bool:
        return not files.exists(self.spark, self._pointer(version_number))

    def _point_to(self, version: Version) -> None:
        manifest_json = json.dumps({"schema": self.schema} | asdict(version))
        files.write_new_text(self.spark, self._pointer(version.number), manifest_json)


def is_large_input(df: DataFrame) -> bool:
    """Return whether the input is large enough to justify an extra scan to avoid a shuffle."""
    return scanned_bytes(df) > BULK_BYTES


def _get_staging_dir(piece: str) -> str:
    return "/".join(piece.split("/")[:2])
