"""Fit linear models with MLlib and score them with native column expressions."""

from collections.abc import Sequence

from pyspark.ml import Predictor
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from marketmart.learning.store import store_parameters
from marketmart.sources.warehouse import Warehouse

INTERCEPT = "(intercept)"
WEIGHTS_SCHEMA = {"feature": "string", "weight": "double"}
# Task completion order affects the last digits of the weights, so round for reproducibility.
WEIGHT_DECIMAL_PLACES = 6


def fit_and_store(
    warehouse: Warehouse,
    model_name: str,
    estimator: Predictor,
    training_data: DataFrame,
    features: Sequence[str],
) -> DataFrame:
    """Fit ``label`` on the features and return the stored weights (empty without training data)."""
    rows = []
    if not training_data.isEmpty():
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        model = estimator.fit(assembler.transform(training_data))
        weights = zip(
            (INTERCEPT, *features), (model.intercept, *model.coefficients.toArray())
        )
        rows = [
            (feature, round(float(weight), WEIGHT_DECIMAL_PLACES))
            for feature, weight in weights
        ]
    return store_parameters(warehouse, model_name, rows, WEIGHTS_SCHEMA)


def linear_score(weights: DataFrame, untrained: Column) -> Column:
    """Build a scoring expression from stored weights, or return ``untrained`` if there are none."""
    terms = [
        lit(weight) if feature == INTERCEPT else col(feature) * weight
        for feature, weight in sorted(weights.collect())
    ]
    return sum(terms) if terms else untrained
