"""Reports on macro series of any frequency."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    median,
    next_day,
    sequence,
    stddev_pop,
    struct,
    trunc,
    try_divide,
    when,
)

from marketmart.datasets import ECON
from marketmart.functions.dates import is_weekend, month_number
from marketmart.functions.numbers import reading_percent
from marketmart.operators.rows import dedup_latest, latest_n_per_key
from marketmart.operators.runs import number_runs
from marketmart.operators.series import entity_window, cumulative_window
from marketmart.runtime import broadcast_if_small, materialize
from marketmart.schemas import LOAD_METADATA


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by observation date."""
    return entity_window(*ECON.key)


def build_vintages(econ_indicators: DataFrame) -> DataFrame:
    """Build each observation's revision history, with a validity interval for every vintage."""
    key = ["series_id", "date"]
    non_null = econ_indicators.dropna(subset=[*key, "value"])
    loads = dedup_latest(non_null, [*key, "loaded_at"], ["extract_date", "value"])
    numbered = number_runs(loads, key, ["loaded_at"], ["value"])
    # Replicate each load to the previous and next vintage. Unlike lag and lead, this doesn't
    # require all of an observation's vintages to be in one partition.
    step = col("step")
    value = col("value")
    loaded_at = col("loaded_at")
    vintage_value = F.min(when(step == 0, value))
    return (
        numbered.withColumn("step", explode(lit([-1, 0, 1])))
        .filter(col("run_no") + step > 0)
        .groupBy(*key, (col("run_no") + step).cast("int").alias("vintage_no"))
        .agg(
            vintage_value.alias("observation_value"),
            F.min(when(step == 0, loaded_at)).alias("known_from"),
            F.min(when(step == -1, loaded_at)).alias("known_to"),
            (vintage_value - F.min(when(step == 1, value))).alias("revision"),
        )
        .dropna(subset="known_from")
        .withColumnRenamed("date", "observation_date")
    )


def compute_revision_bias(econ_indicators: DataFrame) -> DataFrame:
    """Summarise the count, size and direction of revisions to each series' initial releases."""
    load = struct(*LOAD_METADATA, "value")
    revision = col("revision")
    return (
        econ_indicators.dropna(subset=["series_id", "date", "value"])
        .groupBy("series_id", "date")
        .agg((F.max(load)["value"] - F.min(load)["value"]).alias("revision"))
        .groupBy("series_id")
        .agg(
            count("*").alias("n_observations"),
            count_if(revision > 0).alias("n_revised_up"),
            count_if(revision < 0).alias("n_revised_down"),
            avg(revision).alias("mean_revision"),
            avg(F.abs(revision)).alias("mean_absolute_revision"),
        )
    )


def estimate_release_calendar(
    econ_indicators: DataFrame, n_recent: int = 5
) -> DataFrame:
    """Estimate each series' next release date from the interval and delay of its recent readings.

    The minimum delay is used because history backfilled by the initial load appears late. Weekend
    due dates roll forward to Monday. ``days_overdue`` runs from the due date to the table's latest
    load, and ``is_stalled`` is true once it exceeds both the series' interval and a week. For a
    series with a single reading, the interval and all columns derived from it are null.
    """
    day = col("date")
    due_date = expr("date_add(last_date, spacing_days + delay_days)")
    last_load_date = econ_indicators.agg(F.max("loaded_at").cast("date")).first()[0]
    load_delays = (
        econ_indicators.dropna(subset=["series_id", "date", "value"])
        .groupBy("series_id", day)
        .agg(datediff(F.min("loaded_at").cast("date"), day).alias("delay"))
    )
    interval_days = datediff(day, lag(day).over(entity_window("series_id", "date")))
    adjusted_due_date = when(is_weekend(due_date), next_day(due_date, "Mon")).otherwise(
        due_date
    )
    overdue_end_date = greatest(lit(last_load_date).cast("date"), "next_release_due")
    return (
        latest_n_per_key(load_delays, "series_id", "date", n_recent + 1)
        .withColumn("spacing", interval_days)
        .filter(col("recency") <= n_recent)
        .groupBy("series_id")
        .agg(
            F.max(day).alias("last_date"),
            ceil(median("spacing")).cast("int").alias("spacing_days"),
            F.min("delay").alias("delay_days"),
        )
        .withColumn("next_release_due", adjusted_due_date)
        .withColumn("days_overdue", datediff(overdue_end_date, "next_release_due"))
        .withColumn(
            "is_stalled", col("days_overdue") > greatest("spacing_days", lit(7))
        )
    )


def aggregate_monthly_readings(readings: DataFrame) -> DataFrame:
    """Compute the count, mean and last reading per series and month. Empty months are omitted."""
    return (
        readings.repartition("series_id")
        .groupBy("series_id", trunc("observation_date", "month").alias("month_start"))
        .agg(
            count("*").cast("int").alias("n_readings"),
            avg("observation_value").alias("mean_value"),
            max_by("observation_value", "observation_date").alias("end_value"),
            F.max("observation_date").alias("end_value_date"),
        )
        .withColumn("month_no", month_number(col("month_start")))
    )


def build_monthly_panel(readings: DataFrame) -> DataFrame:
    """Resample each series to monthly frequency, forward-filling the last value into gaps."""
    months_to_next = lead("month_no").over(
        entity_window("series_id", "month_no")
    ) - col("month_no")
    is_observed = col("months_on") == 0
    return (
        aggregate_monthly_readings(readings)
        .withColumn("n_months", coalesce(months_to_next, lit(1)))
        .withColumn("months_on", explode(sequence(lit(0), col("n_months") - 1)))
        .select(
            "series_id",
            add_months("month_start", "months_on").alias("month_start"),
            when(is_observed, col("n_readings")).otherwise(0).alias("n_readings"),
            when(is_observed, col("mean_value")).alias("mean_value"),
            "end_value",
            "end_value_date",
        )
    )


def compute_year_over_year(readings: DataFrame, tolerance_days: int = 6) -> DataFrame:
    """Compare each reading with the latest one as of a year earlier, within ``tolerance_days``.

    Each reading is exploded into two rows, one at its own date and a probe row a year earlier,
    so the as-of lookup needs only a single window.
    """
    day = col("observation_date")
    value = col("observation_value")
    is_probe = col("is_probe")
    sort_date = when(is_probe, add_months(day, -12)).otherwise(day)
    as_of_window = cumulative_window(
        Window.partitionBy("series_id").orderBy("position", is_probe)
    )
    latest = col("latest")
    base = when(
        datediff("position", latest["observation_date"]) <= tolerance_days, latest
    )
    return (
        readings.repartition("series_id")
        .withColumn("is_probe", explode(lit([False, True])))
        .withColumn("position", sort_date)
        .withColumn(
            "latest", last(when(~is_probe, struct(day, value)), True).over(as_of_window)
        )
        .filter(is_probe)
        .select(
            *ECON.key,
            value,
            base["observation_date"].alias("base_date"),
            base["observation_value"].alias("base_value"),
        )
        .withColumn(
            "yoy_pct", reading_percent(value - col("base_value"), col("base_value"))
        )
    )


def find_negative_streaks(readings: DataFrame) -> DataFrame:
    """Find streaks of consecutive negative readings and the trough of each."""
    day = col("observation_date")
    value = col("observation_value")
    with_streak_ids = readings.withColumns(
        {
            "spell_no": count_if(value >= 0).over(cumulative_window(series_window())),
            "is_last": lead(day).over(series_window()).isNull(),
        }
    )
    trough = F.min(struct(value, day))
    return (
        with_streak_ids.filter(value < 0)
        .groupBy("series_id", "spell_no")
        .agg(
            F.min(day).alias("start_date"),
            F.max(day).alias("end_date"),
            count("*").cast("int").alias("n_readings"),
            trough["observation_value"].alias("trough_value"),
            trough["observation_date"].alias("trough_date"),
            F.max("is_last").alias("ongoing"),
        )
        .drop("spell_no")
    )


def compute_lead_correlations(
    readings: DataFrame, target: DataFrame, max_lead: int = 6, min_pairs: int = 24
) -> DataFrame:
    """Correlate each series' monthly changes with ``target``'s, 0 to ``max_lead`` months later."""
    target_changes = materialize(
        _compute_monthly_changes(target)
        .withColumn("lead_months", explode(lit(list(range(max_lead + 1)))))
        .selectExpr(
            "month_no - lead_months AS month_no",
            "lead_months",
            "change AS later_change",
        )
    )
    has_variance = [F.min(name) < F.max(name) for name in ("change", "later_change")]
    stddev_product = when(
        has_variance[0] & has_variance[1],
        stddev_pop("change") * stddev_pop("later_change"),
    )
    return (
        _compute_monthly_changes(readings)
        .join(broadcast_if_small(target_changes), "month_no")
        .groupBy("series_id", "lead_months")
        .agg(
            count("*").cast("int").alias("n_pairs"),
            try_divide(covar_pop("change", "later_change"), stddev_product).alias(
                "correlation"
            ),
        )
        .filter(col("n_pairs") >= min_pairs)
    )


def _compute_monthly_changes(readings: DataFrame) -> DataFrame:
    prev_month_window = (
        Window.partitionBy("series_id").orderBy("month_no").rangeBetween(-1, -1)
    )
    change = col("end_value") - F.max("end_value").over(prev_month_window)
    changes = aggregate_monthly_readings(readings).select(
        "series_id", "month_no", change.alias("change")
    )
    return changes.dropna(subset="change").withColumn(
        "change", col("change").cast("double")
    )
