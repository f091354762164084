"""Test analytics that SQL cannot express against reference computations on the staged rows."""

import math
import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from marketmart.analytics import lookalikes, peers
from marketmart.analytics.splits import adjust_for_splits
from marketmart.models.companies import current_companies
from marketmart.models.staging import bars, read_priced_bars
from marketmart.registry import QUERIES
from marketmart.sources.inputs import read_input
from tests.support import (
    assert_same_rows,
    make_bar,
    run_reference_sql,
    make_input_df,
    make_observation,
    build_return_matrix,
    collect_sorted_rows,
    weekdays,
    write_inputs,
)


def index_by_key(df, n_key_columns=2):
    rows = df.collect()
    values_by_key = {
        tuple(row[:n_key_columns]): tuple(row[n_key_columns:]) for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def closes_by_symbol(data_dir):
    staged = (
        run_reference_sql("priced_bars", data_dir)
        .to_pandas()
        .set_index("trade_date")
        .sort_index()
    )
    return {symbol: group.close_price for symbol, group in staged.groupby("symbol")}


def test_macd_matches_recursive_formula(spark, data_dir):
    expected = {}
    for symbol, closes in closes_by_symbol(data_dir).items():
        fast = slow = float(closes.iloc[0])
        signal = 0.0
        for day, close in closes.items():
            fast += (float(close) - fast) * 2 / 13
            slow += (float(close) - slow) * 2 / 27
            signal += (fast - slow - signal) * 2 / 10
            expected[symbol, day] = pytest.approx(
                (fast, slow, fast - slow, signal), abs=1e-10 * slow
            )
    assert index_by_key(QUERIES["ema_macd"](spark, data_dir)) == expected


def test_rsi_matches_recursive_formula(spark, data_dir):
    expected = {}
    for symbol, closes in closes_by_symbol(data_dir).items():
        gain = loss = 0.0
        for n, (day, change) in enumerate(
            closes.diff().iloc[1:].astype(float).items(), 1
        ):
            decay = 1 if n <= 14 else 13 / 14
            gain = decay * gain + max(change, 0) / 14
            loss = decay * loss + max(-change, 0) / 14
            if n >= 14:
                rsi = 100 * gain / (gain + loss) if gain + loss else None
                expected[symbol, day] = pytest.approx((rsi,), abs=1e-9)
    assert index_by_key(QUERIES["relative_strength_index"](spark, data_dir)) == expected


def test_trend_matches_hodrick_prescott_filter(spark, data_dir):
    observations = run_reference_sql("readings", data_dir).to_pandas()
    observations["quarter"] = pd.PeriodIndex(
        observations.observation_date, freq="Q"
    ).start_time.date
    expected = {}
    for series_id, group in observations.groupby("series_id"):
        means = group.observation_value.astype(float).groupby(group.quarter).mean()
        second_diff = np.diff(np.eye(len(means)), 2, axis=0)
        trend = np.linalg.solve(
            np.eye(len(means)) + 1600 * second_diff.T @ second_diff, means
        )
        for (quarter, mean), level in zip(means.items(), trend):
            tolerance = 1e-9 * means.abs().max()
            expected[series_id, quarter] = pytest.approx(
                (mean, level, mean - level), abs=tolerance
            )
    assert index_by_key(QUERIES["econ_trend_cycle"](spark, data_dir)) == expected


def test_factor_exposures_match_least_squares_fit(spark, data_dir):
    closes = closes_by_symbol(data_dir)
    observations = run_reference_sql("readings", data_dir).to_pandas()
    spread = observations.query("series_id == 'SPREAD_D'").set_index("observation_date")
    expected = {}
    for symbol, symbol_closes in closes.items():
        series = [symbol_closes, closes["MKT_ALL"], spread.observation_value]
        aligned = pd.concat(series, axis=1, join="inner").sort_index().to_numpy(float)
        if len(aligned) > 60:
            returns = aligned[1:, :2] / aligned[:-1, :2] - 1
            design = np.column_stack(
                [np.ones(len(returns)), returns[:, 1], np.diff(aligned[:, 2])]
            )
            coefficients = np.linalg.lstsq(design, returns[:, 0])[0]
            expected[(symbol,)] = pytest.approx((len(returns), *coefficients), abs=1e-9)
    assert (
        expected
        and index_by_key(QUERIES["macro_factor_regression"](spark, data_dir), 1)
        == expected
    )


def test_constant_factors_give_null_coefficients(spark, tmp_path):
    days = weekdays("2025-01-01", 61)
    prices = [make_bar("MKT_ALL", day, 7.1) for day in days] + [
        make_bar("A", d, d.day) for d in days
    ]
    spread = [make_observation("SPREAD_D", day, day.day) for day in days]
    data_dir = write_inputs(tmp_path, stock_prices=prices, econ_indicators=spread)
    assert (
        collect_sorted_rows(QUERIES["rolling_beta"](spark, data_dir), "beta")
        == [(None,)] * 2
    )
    exposures_df = QUERIES["macro_factor_regression"](spark, data_dir)
    assert collect_sorted_rows(exposures_df)[0] == ("A", 60, None, None, None)


def test_approx_quantiles_are_observed_returns_within_rank_tolerance(spark, data_dir):
    fact = run_reference_sql("fct_daily_prices", data_dir).to_pandas()
    fact = fact.dropna(subset=["symbol", "trade_date", "daily_return_pct"])
    returns_by_month = fact.daily_return_pct.groupby(
        fact.trade_date.map(lambda day: day.replace(day=1))
    )
    actual = index_by_key(QUERIES["approx_return_quantiles"](spark, data_dir))
    assert len(actual) == 7 * returns_by_month.ngroups
    for (month, percentile), (n, value) in actual.items():
        returns = returns_by_month.get_group(month)
        tolerance = 0.001 * n + 1
        assert n == len(returns) and (returns == value).any()
        min_rank = (returns < value).sum() + 1
        max_rank = (returns <= value).sum()
        assert min_rank - tolerance <= n * percentile / 100 <= max_rank + tolerance


def test_peers_and_groups_do_not_depend_on_tile_size(spark, data_dir):
    bars_df = read_priced_bars(spark, data_dir)
    companies_df = current_companies(read_input(spark, data_dir, "company_lists"))
    peers_df = peers.find_closest_peers(bars_df, companies_df, tile_size=2)
    assert_same_rows(
        peers_df, run_reference_sql("industry_peer_correlations", data_dir)
    )
    groups_df = peers.find_correlated_groups(bars_df, companies_df, tile_size=2)
    assert_same_rows(groups_df, run_reference_sql("comovement_groups", data_dir))


def test_correlation_is_numerically_stable_and_nan_for_constant_series():
    noise = np.random.default_rng(5).normal(size=80)
    constant_on_overlap = np.r_[np.full(70, 0.1), noise[70:]]
    x = np.array([0.5 + 1e-7 * noise, constant_on_overlap, np.zeros(80)])
    correlation, n_days = peers.correlate(
        x, np.array([np.r_[noise[:70], np.full(10, np.nan)]])
    )
    assert correlation[:, 0] == pytest.approx(
        [1, np.nan, np.nan], abs=1e-9, nan_ok=True
    )
    assert (n_days == 70).all()


@pytest.mark.parametrize(
    "limits", [{}, {"largest_bucket": 3, "tile_size": 8}], ids=["plain", "crowded"]
)
def test_similar_pairs_have_no_false_positives_and_high_recall(spark, tmp_path, limits):
    rng = np.random.default_rng(6)
    days = weekdays("2025-01-01", 120)
    rows = []
    for cluster in range(40):
        shared_returns = rng.normal(0, 0.02, len(days))
        for member in range(20 if cluster == 0 else 3):
            noise = rng.normal(0, 0.0045 if cluster else 0, len(days))
            closes = 100 * np.cumprod(1 + shared_returns + noise)
            rows += [
                make_bar(f"F{cluster}.{member}", day, close)
                for day, close in zip(days, closes)
            ]
    rows += [make_bar(symbol, day, 5) for symbol in ("FLAT", "flat") for day in days]
    data_dir = write_inputs(
        tmp_path, stock_prices=rows + rows[:50] + [make_bar(None, days[0], 1)]
    )

    returns = build_return_matrix(data_dir).drop(columns=["FLAT", "flat"])
    unit_vectors = returns / np.linalg.norm(returns, axis=0)
    cosines = unit_vectors.T @ unit_vectors
    expected = {
        pair for pair in combinations(sorted(returns), 2) if cosines.loc[pair] >= 0.95
    }
    actual = index_by_key(
        lookalikes.find_similar_pairs(read_priced_bars(spark, data_dir), **limits)
    )
    assert (
        actual.keys() <= expected
        and len(expected) > 230
        and len(expected) - len(actual) <= 3
    )
    assert all(
        value == pytest.approx((cosines.loc[pair],), abs=1e-9)
        for pair, value in actual.items()
    )


def test_lsh_uses_finer_buckets_and_more_bands_for_more_symbols():
    small = lookalikes.choose_lsh_params(10**3, 0.95)
    large = lookalikes.choose_lsh_params(10**8, 0.95)
    assert small[0] < large[0] <= 62 and small[1] < large[1] < 1000


def test_detects_splits_and_ignores_bad_ticks_and_crashes(spark):
    days = weekdays("2025-01-01", 60)
    rng = random.Random(8)

    def make_history(symbol, splits=(), tick_at=None, crash_at=None):
        price, volume, rows = 100.0, 6000, []
        for n, day in enumerate(days):
            ratio = dict(splits).get(n, 1)
            open_price = price / ratio * (0.67 if n == crash_at else 1)
            volume = volume * ratio
            price = open_price * math.exp(rng.gauss(0, 0.01))
            close = price * (10 if n == tick_at else 1)
            rows.append(
                make_bar(symbol, day, close, open=open_price, volume=int(volume))
            )
        return rows

    rows = (
        make_history("TWICE", {20: 2, 40: 1.5})
        + make_history("LAST", {59: 0.2})
        + make_history("TEN", {1: 10})
    )
    rows += [row for n in (0, 30, 59) for row in make_history(f"TICK{n}", tick_at=n)]
    rows += make_history("CRASH", crash_at=30) + [
        make_bar("ODD", days[0], 1, open=None, volume=None)
    ]
    adjusted_df = adjust_for_splits(bars(make_input_df(spark, "stock_prices", rows)))
    assert adjusted_df.count() == len(rows)
    splits_df = adjusted_df.dropna(subset="split_ratio")
    assert collect_sorted_rows(splits_df, "symbol", "trade_date", "split_ratio") == [
        ("LAST", str(days[59]), 0.2),
        ("TEN", str(days[1]), 10),
        ("TWICE", str(days[20]), 2),
        ("TWICE", str(days[40]), 1.5),
    ]
    two_split_bars = (
        adjusted_df.where("symbol = 'TWICE'").orderBy("trade_date").toPandas()
    )
    assert two_split_bars.adjusted_close_price.pct_change().abs().max() < 0.05
    assert set(two_split_bars.adjusted_volume) == {18000}
