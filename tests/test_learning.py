"""Learned models: right rows on odd input, no look-ahead, and quality on held-out data."""

import random
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from marketmart.functions.dates import timestamp_literal
from marketmart.learning import (
    clusters,
    direction,
    factors,
    next_reading,
    nowcast,
    sectors,
    volatility,
)
from marketmart.learning.store import get_metrics_table
from marketmart.models.companies import current_companies
from marketmart.models.staging import read_priced_bars, read_readings
from marketmart.registry import QUERIES
from marketmart.schemas import BAR_PRICES, BAR_VALUES
from marketmart.sources.inputs import read_input
from tests.support import (
    assert_same_rows,
    make_bar,
    run_reference_sql,
    make_observation,
    build_return_matrix,
    collect_sorted_rows,
    weekdays,
    write_inputs,
)

NEW_YEAR = date(2026, 1, 1)
BAR_KEY = ["symbol", "trade_date"]


@pytest.fixture(scope="module")
def large_dir(sample_data):
    return str(sample_data / "sf0.1")


def load_staged_bars(data_dir) -> pd.DataFrame:
    return (
        run_reference_sql("priced_bars", data_dir)
        .to_pandas()
        .sort_values(BAR_KEY)
        .set_index(BAR_KEY)
    )


def quality(warehouse, model) -> dict:
    return dict(get_metrics_table(warehouse, model).read().collect())


def perturb_values_after(rows, day, value, last_kept):
    """The same rows with other values after a date."""
    noise = (1 + pmod(F.hash(*rows.columns), lit(50))).cast(rows.schema[value].dataType)
    return rows.withColumn(
        value, when(col(day) > last_kept, noise).otherwise(col(value))
    )


def test_direction_scores_the_inner_bars_of_the_new_year(spark, odd_dir):
    bars = load_staged_bars(odd_dir)
    next_close = bars.close_price.groupby("symbol").shift(-1)
    inner = bars[next_close.notna() & (bars.bar_no > 1)].query(
        "trade_date >= @NEW_YEAR"
    )
    scored = QUERIES["next_bar_direction"](spark, odd_dir).toPandas().set_index(BAR_KEY)
    assert (
        scored.went_up.to_dict()
        == (next_close[inner.index] > inner.close_price).to_dict()
    )
    assert scored.probability_up.between(0, 1).all()


def test_direction_beats_chance_out_of_sample(spark, warehouse, large_dir):
    priced = read_priced_bars(spark, large_dir)
    scored = direction.score_direction(warehouse, priced, NEW_YEAR).toPandas()
    n_up = scored.went_up.sum()
    n_down = (~scored.went_up).sum()
    area = (
        scored.probability_up.rank()[scored.went_up].mean() - (n_up + 1) / 2
    ) / n_down
    assert area > 0.52
    assert quality(warehouse, direction.MODEL)["area_under_roc"] == pytest.approx(
        area, abs=1e-3
    )


def test_direction_copes_with_a_market_that_only_rose(spark, tmp_path):
    rows = [
        make_bar("A", day, n) for n, day in enumerate(weekdays("2025-12-01", 40), 1)
    ]
    scored = QUERIES["next_bar_direction"](
        spark, write_inputs(tmp_path, stock_prices=rows)
    )
    assert set(collect_sorted_rows(scored, "probability_up")) == {(1.0,)}


@pytest.mark.parametrize(
    "model, score",
    [
        (direction.score_direction, "probability_up"),
        (volatility.forecast_volatility, "forecast_vol"),
    ],
)
def test_bar_scores_are_repeatable_and_blind_to_later_bars(
    spark, warehouse, odd_dir, model, score
):
    priced = read_priced_bars(spark, odd_dir)
    first, second = (
        collect_sorted_rows(
            model(warehouse, bars, NEW_YEAR).where(col("trade_date") == NEW_YEAR),
            "symbol",
            score,
        )
        for bars in (
            priced,
            perturb_values_after(priced, "trade_date", "close_price", NEW_YEAR),
        )
    )
    assert first and first == second


def test_volatilities_are_deviations_of_twenty_log_returns(spark, odd_dir):
    log_returns = np.log1p(load_staged_bars(odd_dir).simple_return)
    trailing = log_returns.groupby("symbol").transform(
        lambda own: own.rolling(20).std()
    )
    wanted = pd.DataFrame(
        {
            "trailing_vol": trailing,
            "realized_vol": trailing.groupby("symbol").shift(-20),
        }
    )
    wanted = wanted.dropna().query("trade_date >= @NEW_YEAR")
    scored = QUERIES["volatility_forecast"](spark, odd_dir).toPandas()
    scored = scored.set_index(BAR_KEY).sort_index()
    pd.testing.assert_frame_equal(scored[wanted.columns], wanted, rtol=1e-9, atol=1e-9)
    assert scored.forecast_vol.between(0, 10).all()


def test_the_volatility_forecast_beats_trailing_volatility(spark, warehouse, large_dir):
    priced = read_priced_bars(spark, large_dir)
    scored = volatility.forecast_volatility(warehouse, priced, NEW_YEAR).toPandas()
    errors = {
        f"{name}_error": (scored[f"{name}_vol"] - scored.realized_vol).abs().mean()
        for name in ("forecast", "trailing")
    }
    assert errors["forecast_error"] < 0.8 * errors["trailing_error"]
    assert quality(warehouse, volatility.MODEL) == pytest.approx(errors)


def test_reading_forecasts_cover_long_series_and_are_blind_to_their_reading(
    spark, warehouse, odd_dir
):
    first_scored = date(2025, 7, 1)
    key = ["series_id", "observation_date"]
    known = run_reference_sql("readings", odd_dir).to_pandas()
    is_training = known.observation_date < first_scored
    wanted = known[
        ~is_training & (is_training.groupby(known.series_id).transform("sum") >= 36)
    ]

    readings = read_readings(spark, odd_dir)
    altered = perturb_values_after(
        readings, "observation_date", "observation_value", date(2025, 6, 30)
    )
    first, second = (
        next_reading.forecast_readings(warehouse, rows, first_scored)
        .toPandas()
        .sort_values(key)
        for rows in (readings, altered)
    )
    assert first[key].values.tolist() == sorted(wanted[key].values.tolist())
    assert np.isfinite(first.forecast_value).all()
    earliest = [
        scored.groupby("series_id").forecast_value.first() for scored in (first, second)
    ]
    pd.testing.assert_series_equal(*earliest)


def test_reading_forecasts_beat_no_change(spark, warehouse, large_dir):
    readings = read_readings(spark, large_dir)
    scored = next_reading.forecast_readings(
        warehouse, readings, date(2025, 7, 1)
    ).toPandas()
    guesses = scored[["forecast_value", "prev_value"]].astype(float)
    misses = guesses.sub(scored.observation_value.astype(float), axis=0).abs()
    errors = misses.groupby(scored.series_id).sum().query("prev_value > 0")
    ratio = (errors.forecast_value / errors.prev_value).clip(upper=2).mean()
    assert ratio < 0.9
    assert quality(warehouse, next_reading.MODEL)["mean_error_ratio"] == pytest.approx(
        ratio
    )


def test_most_sectors_are_inferred_rightly(spark, large_dir):
    inferred = QUERIES["infer_company_sector"](spark, large_dir)
    known = inferred.dropna(subset="known_sector").toPandas()
    assert (
        len(known) > 500 and (known.known_sector == known.predicted_sector).mean() > 0.8
    )


@pytest.mark.parametrize("own_sector", ["Fuel", "Unique", None])
def test_a_symbols_own_sector_does_not_sway_its_prediction(
    spark, warehouse, odd_dir, own_sector
):
    priced = read_priced_bars(spark, odd_dir)
    companies = current_companies(read_input(spark, odd_dir, "company_lists"))
    sector = when(col("symbol") == "AAA", own_sector).otherwise(col("sector"))
    first, second = (
        dict(
            collect_sorted_rows(
                sectors.infer_sectors(warehouse, priced, labels),
                "symbol",
                "predicted_sector",
            )
        )
        for labels in (companies, companies.withColumn("sector", sector))
    )
    assert first.keys() == set(build_return_matrix(odd_dir).columns)
    assert first["AAA"] == second["AAA"] and None not in second.values()


def test_a_symbol_that_shares_no_day_gets_the_commonest_other_sector(spark, tmp_path):
    years = {"A": (2020, "Fuel"), "B": (2021, "Tech"), "C": (2022, "Tech")}
    prices = [
        make_bar(s, d, d.day)
        for s, (year, _) in years.items()
        for d in weekdays(f"{year}-01-01", 61)
    ]
    lists = [(s, "", sector, "", "", "2020-01-01") for s, (_, sector) in years.items()]
    data_dir = write_inputs(tmp_path, stock_prices=prices, company_lists=lists[:2])
    assert collect_sorted_rows(QUERIES["infer_company_sector"](spark, data_dir)) == [
        ("A", "Fuel", "Tech"),
        ("B", "Tech", "Fuel"),
        ("C", None, "Tech"),
    ]


def test_clusters_are_tight_and_reproducible_from_their_stored_centres(
    spark, warehouse, data_dir
):
    result = clusters.cluster_risk_profiles(
        warehouse, read_priced_bars(spark, data_dir, volume=True)
    )
    bars = load_staged_bars(data_dir)
    traded = np.log1p(
        bars.close_price.astype(float) * bars.volume.fillna(0).clip(lower=0)
    )
    wanted = pd.DataFrame(
        {
            "volatility": bars.clipped_return.groupby("symbol").std(),
            "liquidity": traded.groupby("symbol").mean(),
        }
    )[bars.groupby("symbol").size() > 60]
    found = result.toPandas().set_index("symbol").sort_index()
    pd.testing.assert_frame_equal(found[wanted.columns], wanted, rtol=1e-9)

    scaled = (wanted - wanted.mean()) / wanted.std()
    within = scaled - scaled.groupby(found.cluster_id).transform("mean")
    assert set(found.cluster_id) <= set(range(6))
    assert (within**2).values.sum() < 0.3 * (scaled**2).values.sum()
    centres = warehouse.table(
        f"models/{clusters.MODEL_NAME}", clusters.CENTROID_SCHEMA
    ).read()
    assert_same_rows(
        clusters.assign_clusters(result.drop("cluster_id"), centres), result
    )


def test_a_single_symbol_is_its_own_cluster(spark, tmp_path):
    rows = [make_bar("A", day, 5) for day in weekdays("2025-01-01", 61)]
    result = QUERIES["risk_profile_clusters"](
        spark, write_inputs(tmp_path, stock_prices=rows)
    )
    assert collect_sorted_rows(result, "volatility", "cluster_id") == [(0, 0)]


def check_factors(spark, warehouse, data_dir):
    returns = build_return_matrix(data_dir)
    found = factors.fit_factor_loadings(
        warehouse, read_priced_bars(spark, data_dir)
    ).toPandas()
    loadings = found.pivot(index="symbol", columns="factor_no", values="loading")
    n_factors = min(3, returns.shape[1])
    assert (loadings.T @ loadings).values == pytest.approx(np.eye(n_factors), abs=1e-8)
    strengths = ((returns @ loadings) ** 2).sum()
    assert (strengths.diff().dropna() <= 1e-12).all()
    assert (
        strengths.sum()
        >= 0.999 * (np.linalg.svd(returns, compute_uv=False)[:3] ** 2).sum()
    )
    stored = (
        warehouse.table(f"models/{factors.MODEL}", factors.FACTOR_RETURN_SCHEMA)
        .read()
        .collect()
    )
    daily = returns @ loadings
    assert all(
        daily.at[day, n] == pytest.approx(value, abs=1e-9) for day, n, value in stored
    )
    return stored


def test_factors_are_the_strongest_orthonormal_ones(spark, warehouse, data_dir):
    assert check_factors(spark, warehouse, data_dir)


@pytest.mark.parametrize("n_moving, n_flat", [(4, 0), (0, 4), (1, 1)])
def test_factors_are_completed_when_returns_span_too_little(
    spark, warehouse, tmp_path, n_moving, n_flat
):
    days = weekdays("2025-01-01", 61)
    rows = [
        make_bar(f"M{n}", day, 50 + day.day) for n in range(n_moving) for day in days
    ]
    rows += [make_bar(f"F{n}", day, 5) for n in range(n_flat) for day in days]
    check_factors(spark, warehouse, write_inputs(tmp_path / "data", stock_prices=rows))


def test_planted_stress_is_recovered(spark, tmp_path):
    rng = np.random.default_rng(9)
    days = weekdays("2025-01-01", 200)
    stressed = np.array([50 <= n < 80 or 150 <= n < 170 for n in range(len(days))])
    scale = np.where(stressed, 0.025, 0.008)
    market = rng.normal(0, scale)
    rows = [make_bar("S0", "2025-01-05", 100), make_bar(None, None, None)]
    for n in range(15):
        closes = 100 * np.cumprod(1 + market + rng.normal(0, scale))
        rows += [make_bar(f"S{n}", day, close) for day, close in zip(days, closes)]
    labelled = QUERIES["market_regimes"](
        spark, write_inputs(tmp_path, stock_prices=rows)
    )
    found = labelled.orderBy("trade_date").toPandas()
    assert found.trade_date.tolist() == days
    assert ((found.regime == "stressed") == stressed).mean() > 0.97


def test_regimes_persist_and_stress_is_the_more_turbulent(spark, large_dir):
    found = QUERIES["market_regimes"](spark, large_dir).orderBy("trade_date").toPandas()
    swings = found.groupby("regime").market_return.std()
    assert swings["stressed"] > 1.5 * swings["calm"]
    assert (found.regime != found.regime.shift()).mean() < 0.05


def test_the_nowcast_beats_the_trend(spark, warehouse, large_dir):
    econ = read_input(spark, large_dir, "econ_indicators")
    days = nowcast.compute_nowcast(warehouse, econ, "OUTPUT_Q").toPandas()
    final = (
        run_reference_sql("readings", large_dir)
        .to_pandas()
        .query("series_id == 'OUTPUT_Q'")
    )
    actual = days.quarter_start.map(
        final.set_index("observation_date").observation_value
    )
    errors = {
        f"{name}_error": (days[f"{name}_value"] / actual.astype(float) - 1).abs().mean()
        for name in ("nowcast", "trend")
    }
    assert errors["nowcast_error"] < 0.7 * errors["trend_error"]
    assert quality(warehouse, nowcast.MODEL) == pytest.approx(errors)


def test_a_misdated_reading_adds_no_day_to_the_nowcast(spark, tmp_path):
    readings = [
        make_observation("OUTPUT_Q", "2025-10-01", 100, "2026-01-28 18:00"),
        make_observation("OUTPUT_Q", "2206-01-01", 100, "2026-01-29 18:00"),
        make_observation("OTHER", "2206-01-05", 1, "2026-01-30 18:00"),
    ]
    days = QUERIES["output_nowcast"](
        spark, write_inputs(tmp_path, econ_indicators=readings)
    )
    wanted = [(f"2026-01-{day}", pytest.approx(100)) for day in (28, 29, 30)]
    assert collect_sorted_rows(days, "as_of_date", "nowcast_value") == wanted


def test_a_nowcast_is_blind_to_later_loads(spark, warehouse, data_dir):
    econ = read_input(spark, data_dir, "econ_indicators")
    so_far = econ.where(col("loaded_at") < timestamp_literal(datetime(2025, 9, 1)))
    with_hindsight, at_the_time = (
        nowcast.compute_nowcast(warehouse, rows, "OUTPUT_Q").where(
            "as_of_date < DATE '2025-08-29'"
        )
        for rows in (econ, so_far)
    )
    assert not at_the_time.where("n_series > 0").isEmpty()
    assert_same_rows(with_hindsight, at_the_time)


def test_planted_anomalies_score_highest(spark, tmp_path):
    rng = random.Random(10)
    days = weekdays("2025-01-01", 150)
    rows = []
    for symbol, deviation in (("QUIET", 0.002), ("WILD", 0.05), ("FLAT", 0)):
        close = 100.0
        for n, day in enumerate(days):
            jump = 0.08 if n == 100 and deviation else rng.gauss(0, deviation)
            opening, close = close, close * (1 + jump)
            volume = int(rng.lognormvariate(10, 0.3)) * (
                300 if (symbol, n) == ("WILD", 50) else 1
            )
            rows.append(make_bar(symbol, day, close, open=opening, volume=volume))
    rows += [
        make_bar("ODD", days[0], None, volume=None),
        make_bar("ODD", days[1], -1, volume=-7),
    ]
    rows += [
        make_bar("TICK", day, 500 if day == days[30] else 50, open=50)
        for day in days[:40]
    ]
    scored = QUERIES["bar_anomaly_scores"](
        spark, write_inputs(tmp_path, stock_prices=rows)
    )
    assert scored.where("anomaly_score BETWEEN 0 AND 1e6").count() == len(rows)
    assert collect_sorted_rows(scored.where("is_anomaly"), *BAR_KEY, "main_cause") == [
        ("ODD", str(days[1]), "impossible"),
        ("QUIET", str(days[100]), "return"),
        ("TICK", str(days[30]), "return"),
        ("WILD", str(days[50]), "volume"),
    ]


def test_impossible_bars_and_bad_ticks_of_the_sample_are_flagged(spark, large_dir):
    scored = QUERIES["bar_anomaly_scores"](spark, large_dir).toArrow()
    in_order = [(name, "ascending") for name in BAR_KEY]
    bars = scored.join(run_reference_sql("bars", large_dir), BAR_KEY).sort_by(in_order)
    numbers = pd.DataFrame({name: bars[name].cast("double") for name in BAR_VALUES})
    flagged = bars["is_anomaly"].to_pandas()
    score = bars["anomaly_score"].to_pandas()
    impossible = (numbers[list(BAR_PRICES)] <= 0).any(axis=1) | (numbers.volume < 0)
    assert impossible.sum() > 100 and flagged[impossible].all()

    closes = np.log(numbers.close_price.where(~impossible)).groupby(
        bars["symbol"].to_pandas()
    )
    rise, fall = closes.diff(), closes.diff(-1)
    ticks = (rise.abs() > 2) & ((rise - fall).abs() < 0.3)
    assert (
        ticks.sum() > 10
        and flagged[ticks].all()
        and (score > score.shift(-1))[ticks].all()
    )


def test_sectors_do_not_depend_on_how_they_are_blocked(spark, odd_dir, monkeypatch):
    whole = QUERIES["infer_company_sector"](spark, odd_dir)
    monkeypatch.setattr(sectors, "BLOCK_CELLS", 200)
    assert_same_rows(QUERIES["infer_company_sector"](spark, odd_dir), whole)


@pytest.mark.parametrize(
    "name, module",
    [
        ("risk_profile_clusters", "clusters"),
        ("statistical_return_factors", "factors"),
        ("market_regimes", "regimes"),
    ],
)
def test_a_fit_that_has_not_converged_is_refused(
    spark, sample_data, monkeypatch, name, module
):
    monkeypatch.setattr(f"marketmart.learning.{module}.MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        QUERIES[name](spark, str(sample_data / "sf0.01"))
