"""Data quality checks: the 18 default end-of-run checks and support for user-defined ones."""

import logging
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from marketmart.operators.rows import union_all
from marketmart.sources.tables import DAY, Periods, Table
from marketmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CHECK_TYPES = NOT_NULL, UNIQUE, ACCEPTED_VALUES = (
    "not_null",
    "unique",
    "accepted_values",
)
REPORT_SCHEMA = {
    "check_id": "string",
    "model_name": "string",
    "column_name": "string",
    "check_name": "string",
    "n_rows": "bigint",
    "failing_rows": "bigint",
    "failures": "bigint",
    "passed": "boolean",
    "control_total": "decimal(38,8)",
}
# Column summed for each relation's control total, used to quickly compare two builds.
CONTROL_COLUMNS = {
    "stock_prices": "close_price",
    "econ_indicators": "value",
    "stg_stock_prices": "close_price",
    "stg_econ_indicators": "observation_value",
    "fct_daily_prices": "moving_avg_20d",
    "fct_econ_readings": "change_from_prev",
}


@dataclass(frozen=True)
class Check:
    """A data quality check on a model's ``column``. Unique checks may use multiple columns.

    Accepted values come from a list (``values``), a ``model.column`` reference (``among``), or a
    dataset's tracked entities (``universe``). Nulls pass every check type except not_null.
    """

    model: str
    column: str | Sequence[str]
    kind: str
    universe: str | None = None
    values: Sequence | None = None
    among: str | None = None
    check_id: str | None = None

    @property
    def columns(self) -> list[str]:
        return [self.column] if isinstance(self.column, str) else list(self.column)

    @property
    def label(self) -> str:
        return self.check_id or f"{self.model}.{','.join(self.columns)}.{self.kind}"


def _not_null_checks(model: str, *columns: str) -> list[Check]:
    return [Check(model, column, NOT_NULL) for column in columns]


CHECKS = (
    *_not_null_checks("stg_stock_prices", "symbol", "trade_date", "close_price"),
    *_not_null_checks(
        "stg_econ_indicators", "series_id", "observation_date", "observation_value"
    ),
    *_not_null_checks("fct_daily_prices", "symbol", "trade_date", "daily_return_pct"),
    *_not_null_checks("fct_econ_readings", "series_id", "observation_date"),
    *_not_null_checks("dim_company", "company_key", "symbol"),
    *_not_null_checks("dim_time", "date_day"),
    Check("dim_company", "company_key", UNIQUE),
    Check("dim_time", "date_day", UNIQUE),
    Check("fct_daily_prices", "symbol", ACCEPTED_VALUES, "stocks"),
    Check("fct_econ_readings", "series_id", ACCEPTED_VALUES, "econ"),
)


@dataclass(frozen=True)
class CheckRunResult:
    """The persisted report and failed check IDs for a run."""

    report: DataFrame
    failed: list[str]

    @property
    def ok(self) -> bool:
        return not self.failed


def parse_checks(config: Mapping[str, Mapping]) -> list[Check]:
    """Build checks from a mapping of check ID to ``Check`` fields, such as parsed JSON."""
    return [Check(check_id=check_id, **fields) for check_id, fields in config.items()]


def validate_check_definitions(
    checks: Sequence[Check], model_columns: Mapping[str, Collection[str]]
) -> None:
    """Raise ``ValueError`` if the check definitions are invalid for the given model columns."""
    if not checks:
        raise ValueError("no checks are declared")
    label_counts = Counter(check.label for check in checks)
    for check in checks:
        column_refs = [(check.model, column) for column in check.columns or [None]]
        column_refs += [check.among.partition(".")[::2]] if check.among else []
        value_sources = [
            s for s in (check.universe, check.values, check.among) if s is not None
        ]
        if label_counts[check.label] > 1:
            raise ValueError(f"{check.label} is declared twice")
        if check.kind not in CHECK_TYPES:
            raise ValueError(f"{check.label}: unknown kind {check.kind}")
        if len(check.columns) > 1 and check.kind != UNIQUE:
            raise ValueError(
                f"{check.label}: only a unique check takes several columns"
            )
        if check.kind == ACCEPTED_VALUES and len(value_sources) != 1:
            raise ValueError(f"{check.label}: give one of values, among and universe")
        for model, column in column_refs:
            if model not in model_columns:
                raise ValueError(f"{check.label}: unknown model {model}")
            if column not in model_columns[model]:
                raise ValueError(f"{check.label}: unknown column {column}")


def check_not_null(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per not_null violation, tagged with ``model_name`` and ``column_name``."""
    failed_checks = array(
        *(when(isnull(*c.columns), struct(*_check_metadata_columns(c))) for c in checks)
    )
    failing_rows = df.filter(reduce(or_, (isnull(*check.columns) for check in checks)))
    return failing_rows.select("*", inline(array_compact(failed_checks))).drop(
        "check_id", "check_name"
    )


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per key in ``n_rows`` and set ``fails`` for duplicate keys with no nulls."""
    all_non_null = reduce(and_, map(isnotnull, columns))
    key_counts = df.groupBy(*columns).agg(F.count("*").alias("n_rows"))
    return key_counts.withColumn("fails", all_non_null & (col("n_rows") > 1))


def check_accepted_values(
    df: DataFrame, column: str, accepted: DataFrame | Sequence
) -> DataFrame:
    """Count rows per value in ``n_rows`` and set ``fails`` for non-null values not in ``accepted``.

    ``accepted`` is a sequence of values or a single-column DataFrame.
    """
    value_counts = df.groupBy(col(column).alias("value")).agg(
        F.count("*").alias("n_rows")
    )
    if isinstance(accepted, DataFrame):
        value_counts = value_counts.join(
            accepted.toDF("match").distinct(), expr("value = match"), "left"
        )
        is_unmatched = isnull("match")
    else:
        is_unmatched = ~col("value").isin(
            [value for value in accepted if value is not None]
        )
    return value_counts.withColumn("fails", isnotnull("value") & is_unmatched)


def control_total(model: str | None) -> Column:
    """Return the sum of a model's control column, or null if it has none."""
    total = F.sum(expr(CONTROL_COLUMNS.get(model, "NULL")))
    return total.cast(REPORT_SCHEMA["control_total"]).alias("control_total")


def evaluate(
    models: Mapping[str, DataFrame],
    tracked: DataFrame | None,
    checks: Sequence[Check] = CHECKS,
    totals: bool = False,
) -> DataFrame:
    """Count failures for all checks in one query. Each model's not_null checks share one scan.

    ``failures`` counts rows for not_null checks and distinct failing values for other checks. If
    ``totals`` is set, the not_null scan also computes the model's ``control_total``.
    """
    validate_check_definitions(
        checks, {name: df.columns for name, df in models.items()}
    )
    results = []
    for model, df in models.items():
        model_checks = [check for check in checks if check.model == model]
        null_counts = [
            (c, count_if(isnull(*c.columns)))
            for c in model_checks
            if c.kind == NOT_NULL
        ]
        if null_counts:
            total = control_total(model if totals else None)
            report_rows = [
                _build_report_row(check, F.count("*"), n_null, n_null, total)
                for check, n_null in null_counts
            ]
            results.append(df.agg(array(*report_rows).alias("lines")))
        for check in model_checks:
            if check.kind != NOT_NULL:
                failure_counts = F.sum(when(col("fails"), col("n_rows"))), count_if(
                    "fails"
                )
                report_row = _build_report_row(
                    check, F.sum("n_rows"), *failure_counts, control_total(None)
                )
                results.append(
                    _run_value_check(check, models, tracked).agg(
                        array(report_row).alias("lines")
                    )
                )
    return (
        union_all(results)
        .select(inline("lines"))
        .withColumn("passed", col("failures") == 0)
    )


def reports_table(warehouse: Warehouse) -> Table:
    schema = {"run_date": "date"} | REPORT_SCHEMA
    return warehouse.table("audit/check_reports", schema, Periods("run_date", DAY))


def run_checks(
    warehouse: Warehouse,
    models: Mapping[str, DataFrame],
    tracked: DataFrame | None,
    run_date: date,
    checks: Sequence[Check] = CHECKS,
    totals: bool = False,
) -> CheckRunResult:
    """Run all checks, overwrite the report partition for ``run_date`` and return the result."""
    table = reports_table(warehouse)
    periods = [table.partitioning.of_day(run_date)]
    results = evaluate(models, tracked, checks, totals)
    table.replace_periods(results.withColumn("run_date", lit(run_date)), periods)
    report = table.read(periods).select(*REPORT_SCHEMA)
    failed_ids = sorted(
        check_id
        for (check_id,) in report.filter(~col("passed")).select("check_id").collect()
    )
    if failed_ids:
        log.warning(
            "the run of %s failed its checks: %s", run_date, ", ".join(failed_ids)
        )
    return CheckRunResult(report, failed_ids)


def _run_value_check(
    check: Check, models: Mapping[str, DataFrame], tracked: DataFrame | None
) -> DataFrame:
    if check.kind == UNIQUE:
        return check_unique(models[check.model], check.columns)
    accepted = check.values
    if check.among:
        model, _, column = check.among.partition(".")
        accepted = models[model].select(column)
    elif check.universe:
        if tracked is None:
            raise ValueError(f"{check.label} needs the tracked entities")
        accepted = tracked.filter(col("dataset") == check.universe).select("entity_id")
    return check_accepted_values(models[check.model], *check.columns, accepted)


def _check_metadata_columns(check: Check) -> list[Column]:
    metadata = check.label, check.model, ",".join(check.columns), check.kind
    return [lit(value).alias(name) for name, value in zip(REPORT_SCHEMA, metadata)]


def _build_report_row(
    check: Check, n_rows: Column, failing_rows: Column, failures: Column, total: Column
) -> Column:
    counts = {"n_rows": n_rows, "failing_rows": failing_rows, "failures": failures}
    count_cols = [coalesce(count, lit(0)).alias(name) for name, count in counts.items()]
    return struct(*_check_metadata_columns(check), *count_cols, total)
