"""Per-entity time series operators. Staging limits each series to one row per day."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import asc_nulls_last

from marketmart.operators.spread import spread
from marketmart.schemas import to_ddl

ROWS_PER_CALL = 50_000


def entity_window(entity: str, day: str) -> WindowSpec:
    """Return a window partitioned by entity and ordered by date, nulls last."""
    return Window.partitionBy(entity).orderBy(asc_nulls_last(day))


def trailing_window(window: WindowSpec, n: int) -> WindowSpec:
    """Return a window over the current row and the ``n - 1`` preceding rows."""
    return window.rowsBetween(1 - n, 0)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return a window over the current row and all preceding rows."""
    return window.rowsBetween(Window.unboundedPreceding, 0)


def preceding_window(window: WindowSpec) -> WindowSpec:
    """Return a window over all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Return a window over the entire partition, preserving its ordering."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def map_series(
    df: DataFrame,
    entity: str,
    day: str,
    func: Callable[[pd.DataFrame, pd.Series], Mapping[str, ArrayLike]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Compute double columns with a per-entity recurrence that window functions can't express.

    ``func`` receives the non-key columns of multiple complete series in date order, with no nulls,
    and a series number for each row. It returns one value per row for each of ``output_cols``.
    Each call receives about ``ROWS_PER_CALL`` rows, which bounds worker memory and amortizes the
    call overhead that ``applyInPandas`` would incur for every entity.
    """
    value_cols = [name for name in df.columns if name not in (entity, day)]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_entity(batches, entity, ROWS_PER_CALL):
            lengths = np.diff(_entity_end_offsets(batch[entity]), prepend=0)
            series_no = pd.Series(np.repeat(np.arange(len(lengths)), lengths))
            pdf = pd.DataFrame({name: batch[name].to_numpy() for name in value_cols})
            results = func(pdf, series_no)
            keys = {entity: batch[entity], day: batch[day]}
            yield pa.record_batch(
                keys | {name: pa.array(results[name]) for name in output_cols}
            )

    sorted_df = spread(df, entity).sortWithinPartitions(entity, asc_nulls_last(day))
    schema = {entity: "string", day: "date"} | dict.fromkeys(output_cols, "double")
    return sorted_df.mapInArrow(process_batches, to_ddl(schema))


def _rebatch_by_entity(
    batches: Iterator[pa.RecordBatch], entity: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into batches of about ``size`` rows, split at entity boundaries."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= size:
            combined = _concat_batches(buffer)
            last_start = [0, *_entity_end_offsets(combined[entity])][-2]
            if last_start:
                yield combined.slice(0, last_start)
            buffer = [combined.slice(last_start)]
    if sum(map(len, buffer)):
        yield _concat_batches(buffer)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    [combined] = pa.Table.from_batches(batches).combine_chunks().to_batches()
    return combined


def _entity_end_offsets(entities: pa.Array) -> np.ndarray:
    return pc.run_end_encode(entities).run_ends.to_numpy()
