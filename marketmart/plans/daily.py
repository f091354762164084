"""The weekday pipeline, from feed responses to validated fact tables. Works with any scheduler."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from marketmart.datasets import DATASETS, Dataset
from marketmart.plans.extract import ExtractReport, extract_feed
from marketmart.plans.facts import advance_fact, high_water_mark
from marketmart.plans.load import load_seed, reload_raw_table
from marketmart.plans.refresh import (
    FactWriter,
    build_models,
    check_models,
    validate_checks,
)
from marketmart.plans.snapshot import snapshot_seed
from marketmart.quality.checks import CHECKS, Check
from marketmart.runtime import create_local_df, scratch_scope, run_concurrently
from marketmart.sources.tables import DAY, Periods, Table
from marketmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RUN_HOUR = 18
RUN_LOG_SCHEMA = {
    "run_date": "date",
    "dataset": "string",
    "n_objects": "bigint",
    "raw_rows": "bigint",
    "fact_rows": "bigint",
    "high_water_mark": "date",
    "n_failed_entities": "bigint",
    "checks_passed": "boolean",
}
RESPONSE_CHECKSUM_SCHEMA = {"run_date": "date", "checksum": "decimal(38,0)"}


@dataclass(frozen=True)
class DailyJob:
    """The daily pipeline for a warehouse and its inputs.

    Every stage is idempotent and stores its state in the warehouse, and the run timestamp is
    derived from the run date. An interrupted run can therefore simply be restarted.

    By default each run reloads the raw tables from the entire raw zone. For large raw zones,
    ``load_new_only`` parses only the documents for the dates landed by the run. With
    ``free_superseded``, a run ends by deleting superseded data written by this job.
    """

    warehouse: Warehouse
    responses: DataFrame
    tracked: DataFrame
    seed_path: str
    write_fact: FactWriter = advance_fact
    load_new_only: bool = False
    checks: Sequence[Check] = CHECKS
    free_superseded: bool = False
    retries: int = 2
    retry_delay_seconds: float = 300

    @property
    def run_log(self) -> Table:
        """The audit table recording each dataset's state after each completed run."""
        partitioning = Periods("run_date", DAY, rebalance=False)
        return self.warehouse.table("audit/runs", RUN_LOG_SCHEMA, partitioning)

    def run(self, run_date: date) -> bool:
        """Execute one run; return whether every entity was fetched and every check passed.

        Late-arriving responses for completed runs are also landed and loaded.
        """
        warehouse = self.warehouse
        validate_checks(warehouse, self.checks)
        run_ts = datetime(run_date.year, run_date.month, run_date.day, RUN_HOUR)
        source_checksums, landed_checksums = self._reply_checksums()
        late_dates = [
            day
            for day in self._late_dates(source_checksums, landed_checksums)
            if day != run_date
        ]

        def extract_dataset(dataset: Dataset) -> ExtractReport:
            if late_dates:
                extract_feed(
                    warehouse, dataset, self.responses, self.tracked, late_dates
                )
            return extract_feed(
                warehouse, dataset, self.responses, self.tracked, [run_date]
            )

        def load_dataset(dataset: Dataset) -> None:
            zone = warehouse.raw_zone(dataset)
            if not self.load_new_only:
                reload_raw_table(warehouse, dataset, zone.read(), run_ts)
                return
            # Use each date's own run timestamp so late documents cannot override newer extracts.
            for day in (*late_dates, run_date):
                documents = zone.read([day.isoformat()])
                loaded_at = datetime.combine(day, run_ts.time())
                reload_raw_table(warehouse, dataset, documents, loaded_at, run_date=day)

        extract_reports = self._for_both_feeds(extract_dataset)
        self._for_both_feeds(load_dataset)
        self._attempt(load_seed, warehouse, self.seed_path)
        self._attempt(snapshot_seed, warehouse, run_ts)
        self._attempt(build_models, warehouse, self.write_fact)
        check_result = self._attempt(
            check_models, warehouse, self.tracked, run_date, self.checks
        )

        def collect_run_stats(dataset: Dataset) -> tuple:
            fact = warehouse.fact(dataset)
            return (
                run_date,
                dataset.name,
                warehouse.raw_zone(dataset).read().count(),
                warehouse.raw_table(dataset).read().count(),
                fact.read().count(),
                high_water_mark(fact, dataset),
                extract_reports[dataset].n_failed,
                check_result.ok,
            )

        stats_df = create_local_df(
            warehouse.spark,
            list(self._for_both_feeds(collect_run_stats).values()),
            RUN_LOG_SCHEMA,
        )
        self._attempt(self.run_log.replace_periods, stats_df, [run_date.isoformat()])
        landed_checksums |= {
            day: source_checksums.get(day) for day in (*late_dates, run_date)
        }
        checksums_df = create_local_df(
            warehouse.spark, list(landed_checksums.items()), RESPONSE_CHECKSUM_SCHEMA
        )
        self._attempt(self._landed_replies.replace, checksums_df)
        if self.free_superseded:
            warehouse.free_superseded()
        return check_result.ok and all(report.ok for report in extract_reports.values())

    def catch_up(self) -> bool:
        """Run every date with responses after the last completed run, oldest first.

        If no dates are pending but late responses have arrived, repeat the last completed run.
        """
        source_checksums, landed_checksums = self._reply_checksums()
        last_run_date = self._last_finished()
        pending_dates = sorted(day for day in source_checksums if day > last_run_date)
        if not pending_dates and self._late_dates(source_checksums, landed_checksums):
            pending_dates = [last_run_date]
        results = [self.run(day) for day in pending_dates]
        return all(results)

    @property
    def _landed_replies(self) -> Table:
        return self.run_log.companion("replies", RESPONSE_CHECKSUM_SCHEMA)

    def _reply_checksums(self) -> tuple[dict, dict]:
        """Return checksums of the source responses and the landed responses, keyed by run date."""
        checksum = F.sum(
            xxhash64("response_id").cast(RESPONSE_CHECKSUM_SCHEMA["checksum"])
        )
        checksums_df = self.responses.groupBy("extract_date").agg(checksum)
        return dict(checksums_df.collect()), dict(self._landed_replies.read().collect())

    def _last_finished(self) -> date:
        return max(map(date.fromisoformat, self.run_log.periods()), default=date.min)

    def _late_dates(self, source_checksums: dict, landed_checksums: dict) -> list[date]:
        last_run_date = self._last_finished()
        return sorted(
            day
            for day in source_checksums
            if day <= last_run_date
            and source_checksums[day] != landed_checksums.get(day)
        )

    def _for_both_feeds(self, stage: Callable[[Dataset], Any]) -> dict[Dataset, Any]:
        tasks = [partial(self._attempt, stage, dataset) for dataset in DATASETS]
        return dict(zip(DATASETS, run_concurrently(self.warehouse.spark, *tasks)))

    def _attempt(self, stage: Callable, *args) -> Any:
        scoped_stage = scratch_scope()(stage)
        for _ in range(self.retries):
            try:
                return scoped_stage(*args)
            except Exception:
                log.exception("stage %s failed and will be tried again", stage.__name__)
                time.sleep(self.retry_delay_seconds)
        return scoped_stage(*args)
