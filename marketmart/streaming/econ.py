"""Streaming job that tracks the latest reading of each macroeconomic series."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lag, lead

from marketmart.datasets import ECON
from marketmart.models.facts import with_econ_metrics
from marketmart.models.staging import rename_staging_columns, stage
from marketmart.operators.rows import latest_n_per_key
from marketmart.operators.series import entity_window
from marketmart.schemas import LOAD_METADATA, READING_TYPE, READING_KEY
from marketmart.sources.tables import SourceOffset
from marketmart.sources.warehouse import Warehouse
from marketmart.streaming.job import StreamJob

STAGED_READING_SCHEMA = (
    READING_KEY | {"observation_value": READING_TYPE} | LOAD_METADATA
)
LATEST_READING_SCHEMA = READING_KEY | {
    "observation_value": READING_TYPE,
    "prev_date": "date",
    "prev_value": READING_TYPE,
    "change_from_prev": "decimal(19,4)",
}


def latest_readings(warehouse: Warehouse, econ_indicators: DataFrame) -> StreamJob:
    """Maintain the latest reading for each series and its change from the previous reading.

    Readings are never deleted, so a date that drops out of a series' latest two cannot re-enter.
    Only those two rows per series need to be kept as state.
    """
    state_table = warehouse.table("staging/newest_econ_readings", STAGED_READING_SCHEMA)
    output_table = warehouse.table("analytics/econ_board", LATEST_READING_SCHEMA)

    def merge_batch(batch_df: DataFrame, _: SourceOffset) -> None:
        candidates_df = rename_staging_columns(batch_df, ECON).unionByName(
            state_table.read()
        )
        state_table.replace(latest_n_per_key(stage(candidates_df, ECON), *ECON.key, 2))
        date_col = col(ECON.day)
        window = entity_window(*ECON.key)
        metrics_df = with_econ_metrics(state_table.read()).withColumns(
            {
                "prev_date": lag(date_col).over(window),
                "next_date": lead(date_col).over(window),
            }
        )
        output_table.replace(metrics_df.filter(col("next_date").isNull()))

    valid_df = econ_indicators.dropna(subset=["series_id", "date", "value"])
    return StreamJob(
        warehouse, "latest_readings", valid_df, merge_batch, output_table.read
    )
