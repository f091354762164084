"""Test that writes do not rely on a Spark setting that a concurrent load may unset."""

import re

from marketmart.datasets import STOCKS
from marketmart.plans.facts import build_fact
from marketmart.runtime import default_setting
from marketmart.sources.inputs import read_input
from tests.support import get_write_plans


def test_write_planned_during_load_still_sorts_by_period(spark, warehouse, odd_dir):
    table = warehouse.fact(STOCKS)
    with default_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "16"):
        build_fact(table, read_input(spark, odd_dir, "stock_prices"), STOCKS)
    [write_plan] = get_write_plans(spark, table.path)
    assert re.search(r"period#\d+ ASC", write_plan)
