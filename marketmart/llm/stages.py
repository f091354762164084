"""Run pipeline stages sequentially, each reading the previous stage's Parquet output."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from marketmart.runtime import scratch_path, scratch_scope
from marketmart.sources import files

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    stages: Sequence[tuple[str, Stage]],
    docs: DataFrame,
    data_dir: str,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the stages, freeing scratch space after each, and return the final persisted output.

    Without ``work_dir``, each output is deleted once the next is complete, so at most two copies of
    the corpus exist. With it, all outputs are kept as checkpoints and completed stages are skipped
    on rerun, so use a new ``work_dir`` whenever the input or settings change.
    """
    spark, previous_dir = docs.sparkSession, None
    for number, (name, stage) in enumerate(stages, 1):
        stage_dir = (
            f"{work_dir}/{number}-{name}" if work_dir else scratch_path(spark, "stage")
        )
        docs = _load_or_compute(spark, stage_dir, partial(stage, spark, docs, data_dir))
        if previous_dir:
            files.remove_owned_folder(spark, previous_dir)
        previous_dir = None if work_dir else stage_dir
    return docs


def _load_or_compute(
    spark: SparkSession, stage_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a stage's completed output, computing and writing it first if needed.

    Each attempt has its own directory, so partial output is never read or deleted.
    """
    for attempt in count(1):
        path = f"{stage_dir}/attempt-{attempt}"
        if not files.exists(spark, path):
            with scratch_scope():
                compute().write.parquet(path)
        elif not files.exists(spark, f"{path}/_SUCCESS"):
            continue
        return spark.read.parquet(path)
