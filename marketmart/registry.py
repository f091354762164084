"""Registry of query functions by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketmart.analytics import queries as analytics
from marketmart.ingest import queries as ingest
from marketmart.learning import queries as learning
from marketmart.models import queries as models
from marketmart.plans import queries as plans
from marketmart.quality import queries as quality
from marketmart.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (ingest, plans, models, quality, analytics, streaming, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
