from types import SimpleNamespace

import pytest

from marketmart import runtime
from marketmart.sources import files


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = runtime.materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_scratch_scope_removes_only_its_own_dirs(spark):
    outer_path = runtime.scratch_path(spark, "step")
    with runtime.scratch_scope():
        (scoped_path,) = runtime.run_concurrently(
            spark, lambda: runtime.scratch_path(spark, "step")
        )
        assert files.exists(spark, scoped_path)
    assert files.exists(spark, outer_path) and not files.exists(spark, scoped_path)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.scratch_path(cluster_session, "step")


def test_broadcasts_only_small_materialized_dataframes(spark, monkeypatch):
    materialized_df = runtime.materialize(spark.range(1000))
    assert runtime.fits_broadcast(materialized_df)
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 100)
    assert runtime.broadcast_if_small(materialized_df) is materialized_df


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(5).count())
        )
    assert completed == [5]


def test_default_setting_is_unset_on_last_exit_and_preserves_session_value(spark):
    conf_key = "spark.marketmart.example"
    with runtime.default_setting(spark, conf_key, "lent"):
        with runtime.default_setting(spark, conf_key, "lent"):
            pass
        assert spark.conf.get(conf_key) == "lent"
    assert spark.conf.get(conf_key, None) is None
    spark.conf.set(conf_key, "own")
    with runtime.default_setting(spark, conf_key, "lent"):
        assert spark.conf.get(conf_key) == "own"
    assert spark.conf.get(conf_key) == "own"
    spark.conf.unset(conf_key)
