import numpy as np
import pytest

from marketmart.llm import mixing
from marketmart.llm.queries import plan_weighted_mix
from marketmart.runtime import create_local_df
from tests.llm.corpus import make_documents_df
from tests.support import collect_sorted_rows

WEIGHT_SCHEMA = {"source": "string", "weight": "double"}


def test_pivotal_sampling_preserves_total_size_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = [0.1, 0.5, 0.9, 0.3, 1, 0.4]
    sizes = [9, 5, 2, 0, 4, 1]
    draws = np.array(
        [mixing.pivot(probabilities, sizes, rng.random(6)) for _ in range(8000)]
    )
    assert draws @ sizes == pytest.approx(np.dot(probabilities, sizes))
    assert ((draws > 0) & (draws < 1)).sum(axis=1).max() == 1
    assert draws.mean(axis=0) == pytest.approx(probabilities, abs=0.02)


def test_mix_matches_hand_computed_targets_on_edge_case_rows(spark):
    words_by_source = {"B": 10, "a": 400, "z": 0, "é": 90, None: 500}
    rows = [
        (n, "word " * size, None, source)
        for n, (source, size) in enumerate(words_by_source.items())
    ]
    rows += [(7, None, None, "z"), *[(None, "w " * 5, None, "B")] * 2]
    docs_df = make_documents_df(spark, rows)
    plan_df = plan_weighted_mix(docs_df)
    # The weights are 5, 2, 1, 5 and 2. Three sources are capped; two split the remaining 680 words evenly.
    assert collect_sorted_rows(
        plan_df, "doc_id", "source_size", "target", "copies", "taken"
    ) == [
        (None, 20, 60, 3, 30),
        (0, 20, 60, 3, 30),
        (1, 400, 340, 1, 400),
        (2, 0, 0, 0, 0),
        (3, 90, 270, 3, 270),
        (4, 500, 340, 1, 500),
        (7, 0, 0, 0, 0),
    ]
    mixed_df = mixing.apply_mix(docs_df, plan_df)
    assert mixed_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(mixed_df.groupBy("doc_id").count()) == [
        (None, 6),
        (0, 3),
        (1, 1),
        (3, 3),
        (4, 1),
    ]


def test_multilevel_sampling_meets_targets_regardless_of_partitioning(spark):
    rows = [
        (n, "w " * (n % 40), None, "hot" if n % 3 else f"s{n % 2}") for n in range(600)
    ]
    sizes_df = mixing.compute_document_sizes(make_documents_df(spark, rows))
    weights_df = create_local_df(
        spark, [("hot", 1.0), ("s0", 1.0), ("absent", 9.0)], WEIGHT_SCHEMA
    )
    targets_df = mixing.compute_source_targets(sizes_df, weights_df, share=0.7)
    plan, repartitioned_plan = (
        mixing.plan_mix(df, targets_df, fan_in=8)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
        for df in (sizes_df, sizes_df.repartition(5))
    )
    assert plan.equals(repartitioned_plan) and len(plan) == 600
    source_totals = plan.groupby("source").agg({"taken": "sum", "target": "first"})
    assert source_totals.target.tolist() == pytest.approx([4095, 4095, 0])
    assert (source_totals.taken - source_totals.target).abs().max() <= 39 / 2
    assert (plan.copies - plan.target / plan.source_size).abs().max() < 1


def test_weights_cycle_across_partitions(spark):
    names = [f"s{n:03}" for n in range(100)]
    sizes_df = create_local_df(
        spark, [(name,) for name in [None, *names]], {"source": "string"}
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        weights = dict(mixing.assign_cyclic_weights(sizes_df, (5, 2, 1)).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert weights == {name: (5, 2, 1)[n % 3] for n, name in enumerate([*names, None])}
