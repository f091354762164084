from pathlib import Path
from urllib.parse import urlparse

import pytest

from marketmart.llm.stages import run_stages
from marketmart.runtime import materialize
from tests.support import collect_sorted_rows


def doubled(spark, docs, data_dir):
    return docs.selectExpr("2 * id AS id")


def stopped(spark, docs, data_dir):
    raise InterruptedError


def test_interrupted_run_resumes_after_last_completed_stage(spark, tmp_path):
    with pytest.raises(InterruptedError):
        run_stages(
            [("first", doubled), ("second", stopped)], spark.range(3), "", str(tmp_path)
        )
    # Simulate the partial file left when an application crashes mid-write.
    partial_file = tmp_path / "2-second" / "attempt-1" / "part-0.parquet"
    partial_file.parent.mkdir(parents=True)
    partial_file.write_bytes(b"PAR1")

    for second_stage in (doubled, stopped):
        stages = [("first", stopped), ("second", second_stage)]
        assert collect_sorted_rows(
            run_stages(stages, spark.range(3), "", str(tmp_path))
        ) == [(0,), (4,), (8,)]
    assert partial_file.exists()


def test_run_deletes_intermediate_files_and_keeps_input_and_result(spark):
    paths = []

    def materializing_stage(spark, docs, data_dir):
        intermediate_df = materialize(doubled(spark, docs, data_dir))
        paths.extend(
            Path(urlparse(df.inputFiles()[0]).path) for df in (docs, intermediate_df)
        )
        return intermediate_df

    result_df = run_stages(
        [("again", materializing_stage)] * 3, materialize(spark.range(2)), ""
    )
    assert collect_sorted_rows(result_df) == [(0,), (8,)]
    assert [path.exists() for path in paths] == [True] + [False] * 5
