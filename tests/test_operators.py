"""Tests for operators that split skewed groups, forcing their large-group code paths."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from marketmart.functions.dates import date_from_weekday_number, weekday_number
from marketmart.operators.components import connected_components
from marketmart.operators.runs import number_runs
from marketmart.runtime import create_local_df
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("largest_group", [0, 50, 10_000])
def test_run_numbers_are_independent_of_split_threshold(spark, largest_group):
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None] * 3 + ["cool"]
    rows = [
        (rng.choice(keys), rng.randrange(150), rng.choice([1] * 8 + [2, None]))
        for _ in range(400)
    ]
    rows += [("copies", 1, 1)] * 300 + [("hot", 75, 2)] * 200 + [("alone", 1, None)]

    expected = Counter()
    for key in {row[0] for row in rows}:
        sorted_rows = sorted(
            (row for row in rows if row[0] == key), key=lambda r: (r[1], r[2] or 0)
        )
        for run_no, (_, run) in enumerate(groupby(sorted_rows, lambda row: row[2]), 1):
            expected.update((*row, run_no) for row in run)

    source_df = create_local_df(
        spark, rows, {"key": "string", "time": "int", "value": "int"}
    )
    numbered_df = number_runs(
        source_df, ["key"], ["time", "value"], ["value"], largest_group
    )
    assert Counter(collect_sorted_rows(numbered_df)) == expected


def test_connected_components_on_chain_star_and_cycle(spark):
    nodes = random.Random(4).sample(range(1000), 163)
    chain = nodes[:100]
    star = nodes[100:160]
    cycle = nodes[160:]
    pairs = [*zip(chain, chain[1:]), *zip(cycle, cycle[1:] + cycle[:1])]
    pairs += [(max(star), node) for node in star if node != max(star)]
    edges_df = create_local_df(
        spark, [(max(p), min(p)) for p in pairs * 2], {"node": "int", "root": "int"}
    )
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_rows(connected_components(edges_df)) == sorted(expected)


def test_weekday_numbers_are_consecutive_across_the_epoch(spark):
    days = [date(1969, 12, 15) + timedelta(n) for n in range(40)]
    source_df = create_local_df(
        spark, [(day,) for day in days if day.weekday() < 5], {"day": "date"}
    )
    number_col = weekday_number(col("day"))
    original_dates, numbers, round_trip_dates = zip(
        *source_df.select(
            "day", number_col, date_from_weekday_number(number_col)
        ).collect()
    )
    assert list(numbers) == list(range(numbers[0], numbers[0] + 30))
    assert round_trip_dates == original_dates
