"""Predict the probability that a symbol's next close is higher using logistic regression."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lag,
    lead,
    lit,
    try_divide,
)

from marketmart.analytics.returns import symbol_window, with_returns
from marketmart.datasets import STOCKS
from marketmart.functions.numbers import clip, deterministic_mean
from marketmart.learning.linear import fit_and_store, linear_score
from marketmart.learning.store import report_metrics
from marketmart.operators.daily import join_by_day
from marketmart.operators.series import cumulative_window
from marketmart.runtime import materialize
from marketmart.sources.warehouse import Warehouse

MODEL = "next_bar_direction"
FEATURES = ("own_move", "market_move", "habit", "flat_share")
# Shrinks a symbol's autocovariance toward zero until it has many more bars than this.
PRIOR_BARS = 100


def build_direction_features(priced: DataFrame) -> DataFrame:
    """Build each bar's label and point-in-time features, which use no later bars.

    Moves are returns scaled by the symbol's cumulative mean absolute return. ``own_move`` is the
    move in excess of the market's, ``habit`` is the move times its lag-1 autocovariance, and
    ``flat_share`` is the fraction of bars so far with an unchanged close.
    """
    window = symbol_window()
    clipped_return = col("clipped_return")
    move = col("move")
    mean_abs_return = avg(F.abs(clipped_return)).over(cumulative_window(window))
    n_bars = count("*").over(cumulative_window(window))
    autocovariance = F.sum("follow_through").over(cumulative_window(window)) / (
        n_bars + PRIOR_BARS
    )
    features = materialize(
        with_returns(priced)
        .dropna(subset="previous_close")
        .withColumn(
            "move",
            coalesce(clip(try_divide(clipped_return, mean_abs_return), 4.0), lit(0.0)),
        )
        .withColumn("follow_through", move * lag(move, 1, 0.0).over(window))
        .select(
            *STOCKS.key,
            move,
            (move * autocovariance).alias("habit"),
            (
                count_if(clipped_return == 0).over(cumulative_window(window))
                / (n_bars + 1)
            ).alias("flat_share"),
            (lead("close_price").over(window) > col("close_price")).alias("went_up"),
            lead("trade_date").over(window).alias("outcome_date"),
        )
    )
    market_moves = materialize(
        features.groupBy("trade_date").agg(
            deterministic_mean(move).alias("market_move")
        )
    )
    labeled = join_by_day(
        features.filter(col("went_up").isNotNull()), market_moves, "trade_date"
    )
    return labeled.withColumn("own_move", move - col("market_move"))


def score_direction(
    warehouse: Warehouse, priced: DataFrame, first_scored: date
) -> DataFrame:
    """Train on outcomes before ``first_scored`` and score the bars on or after that date."""
    features = build_direction_features(priced).withColumn(
        "label", col("went_up").cast("double")
    )
    training = features.filter(col("outcome_date") < first_scored)
    estimator = LogisticRegression(regParam=1e-3, tol=1e-5)
    weights = fit_and_store(warehouse, MODEL, estimator, training, FEATURES)

    probability = 1 / (1 + exp(-linear_score(weights, untrained=lit(0.0))))
    holdout = features.filter(col("trade_date") >= first_scored)
    scored = holdout.withColumn("probability_up", probability)
    # Round to four decimals so the evaluator can aggregate to few distinct scores before sorting.
    predictions = scored.select(
        "label", F.round("probability_up", 4).alias("rawPrediction")
    )
    auc = (
        None
        if predictions.isEmpty()
        else BinaryClassificationEvaluator().evaluate(predictions)
    )
    report_metrics(warehouse, MODEL, {"area_under_roc": auc})
    return scored.select(*STOCKS.key, "went_up", "probability_up")
