"""Shared word pattern, document columns and helpers for vectorized Arrow UDFs over text."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64

from marketmart.schemas import Schema, to_ddl

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 4 * 2**20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20


def document_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column).cast("string"), lit("")).alias("text")


def wrap_documents(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest each row in a ``document`` struct to avoid column name collisions.

    Top-level ``doc_id`` and ``text_hash`` identify the row even if ids are null or duplicated.
    """
    text_hash = xxhash64(text_or_empty()).alias("text_hash")
    return docs.select(
        struct("*").alias("document"), document_id(), text_hash, *extra_cols
    )


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Executors hold several off-heap copies of each batch, and text batches default to tens of
    megabytes. DataFrames are evaluated lazily, so the limit stays set for the rest of the session.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``size`` bytes or list items, without splitting any value.

    Unused Arrow memory is released to the OS after each slice, as workers are reused across tasks.
    """
    lengths = (
        values.value_lengths()
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(values)]):
        yield slice(start, end)
        pa.default_memory_pool().release_unused()


def make_sliced_udf(
    compute: Callable[[pa.Array], Sequence], fields: Schema, size: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """Create a struct-valued Arrow UDF from a function that returns one array per field.

    ``compute`` receives one slice at a time, so its memory use is independent of Spark's batch size.
    """

    @arrow_udf(to_ddl(fields))
    def sliced_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, size):
                yield pa.StructArray.from_arrays(
                    compute(batch[row_slice]), list(fields)
                )

    return sliced_udf
