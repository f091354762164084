"""Locations, schemas and partitioning of the warehouse tables."""

from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession

from marketmart import schemas
from marketmart.datasets import STOCKS, Dataset
from marketmart.runtime import scratch_path
from marketmart.sources.tables import DAY, MONTH, YEAR, Periods, Table

LANDED_DOCUMENT_SCHEMA = {
    "object_key": "string",
    "extract_date": "date",
    "entity_id": "string",
    "response_id": "bigint",
    "fetched_at": schemas.TIMESTAMP,
    "body": "string",
}
BY_RUN_DATE = Periods("extract_date", DAY, rebalance=False)


@dataclass(frozen=True)
class Warehouse:
    """A root directory with the layers ``raw``, ``staging``, ``analytics``, ``quarantine``,
    ``audit``, ``models`` and ``streams``.

    Shared tables are defined here; jobs declare their own with ``table``. Each layer maps to
    a catalog schema whose name starts with ``schema_prefix``.
    """

    spark: SparkSession
    root: str
    schema_prefix: str = ""
    _opened: dict[str, Table] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space with a unique schema prefix."""
        root = scratch_path(spark, "warehouse")
        return cls(spark, root, f"scratch_{root[-12:]}_")

    def table(
        self, name: str, schema: schemas.Schema, partitioning: Periods | None = None
    ) -> Table:
        table = Table(self.spark, f"{self.root}/{name}", schema, partitioning)
        # All handles to a table share the first handle's record of this process's writes.
        return replace(
            self._opened.setdefault(name, table),
            schema=schema,
            partitioning=partitioning,
        )

    def free_superseded(self) -> None:
        """Delete superseded data written through this instance. Call this between jobs.

        Data from earlier processes is never deleted; use ``Table.unused_folders`` to list it.
        """
        for table in self._opened.values():
            if table.drafts:
                table.free_superseded()

    def catalog_name(self, table: Table) -> str:
        return self.schema_prefix + table.path.removeprefix(f"{self.root}/").replace(
            "/", "."
        )

    def raw_zone(self, dataset: Dataset) -> Table:
        """Return the table of landed feed documents, partitioned by run date."""
        return self.table(f"raw/{dataset.name}", LANDED_DOCUMENT_SCHEMA, BY_RUN_DATE)

    def raw_table(self, dataset: Dataset) -> Table:
        """Return the table of loaded rows by run date, with duplicates and source document keys."""
        schema = dataset.raw_schema | {"object_key": "string"}
        return self.table(f"staging/{dataset.raw_table}", schema, BY_RUN_DATE)

    def fact(self, dataset: Dataset) -> Table:
        """Return the dataset's fact table, where ``run_no`` is the run that last wrote each row.

        Facts are partitioned by date, never by entity, because runs and repairs cover date ranges.
        """
        partitioning = Periods(dataset.day, MONTH if dataset is STOCKS else YEAR)
        schema = dataset.fact_schema | {"run_no": "int"}
        return self.table(f"analytics/{dataset.fact_model}", schema, partitioning)

    @property
    def companies(self) -> Table:
        return self.table("analytics/companies", schemas.COMPANY)

    @property
    def company_history(self) -> Table:
        return self.table("analytics/snap_company", schemas.COMPANY_HISTORY)

    @property
    def dim_company(self) -> Table:
        return self.table("analytics/dim_company", schemas.DIM_COMPANY)

    @property
    def dim_time(self) -> Table:
        return self.table("analytics/dim_time", schemas.DIM_TIME)
