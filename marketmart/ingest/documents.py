"""Flatten and validate feed documents.

Each document is loaded in full or rejected. Entries are validated as an array column before being
exploded, so each body is parsed once and no shuffle is needed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat_ws,
    exists,
    inline,
    inline_outer,
    lit,
    map_contains_key,
    map_from_arrays,
    map_keys,
    map_values,
    octet_length,
    size,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from marketmart.datasets import DATASETS, ECON, STOCKS, Dataset
from marketmart.functions.dates import ISO_DATE_PATTERN
from marketmart.functions.keys import (
    entity_id_from_path,
    is_dataset_document,
    run_date_from_path,
)
from marketmart.functions.strict_json import (
    parse_object_members,
    parse_typed_member,
    quote_numbers,
    evaluate_once,
)
from marketmart.schemas import BAR_PRICES

INVALID_STATUSES = ("invalid_json", "invalid_entry")

# Maps each bar column to its field name in the price feed.
BAR_FIELDS = {
    "open_price": "1. open",
    "high_price": "2. high",
    "low_price": "3. low",
    "close_price": "4. close",
    "volume": "5. volume",
}
# The macro feed's placeholder for a missing value.
MISSING_VALUE = "."

# Reject what casts don't handle: they accept padding and non-ASCII digits, and a very large
# exponent would fail the task. The remaining numeric validation is left to the casts.
_NUMERIC_CHARS_PATTERN = r"[0-9.|+-]*+"
_DATE_AND_NUMBERS_PATTERN = rf"\A{ISO_DATE_PATTERN}\|{_NUMERIC_CHARS_PATTERN}(?:[eE][+-]?\d{{1,3}}(?!\d){_NUMERIC_CHARS_PATTERN})*+\z"


def _extract_bar_strings(by_date: Column) -> Column:
    def to_string_struct(trade_date: Column, bar: Column) -> Column:
        fields = [bar[field].alias(column) for column, field in BAR_FIELDS.items()]
        return struct(trade_date.alias("date"), *fields)

    def is_last_for_date(bar: Column, index: Column) -> Column:
        return ~array_contains(F.slice(dates, index + 2, size(dates)), bar["date"])

    # Deduplicate by date, keeping the last entry in the document.
    dates = map_keys(by_date)
    entries = zip_with(dates, map_values(by_date), to_string_struct)
    all_distinct = size(array_distinct(dates)) == size(dates)
    return when(all_distinct, entries).otherwise(F.filter(entries, is_last_for_date))


def drop_missing_observations(observations: Column) -> Column:
    """Drop missing-value placeholders. Null values are kept and invalidate the document."""
    return F.filter(
        observations, lambda entry: ~entry["value"].eqNullSafe(MISSING_VALUE)
    )


@dataclass(frozen=True)
class _FeedLayout:
    """The JSON location of a feed's entries and how to extract them as raw column strings."""

    member: str
    kind: str
    entries: Callable[[Column], Column]
    decimal_fields: list[str]


_BAR_SCHEMA = ", ".join(f"`{field}`: string" for field in BAR_FIELDS.values())
_FEED_LAYOUTS = {
    STOCKS: _FeedLayout(
        "Time Series (Daily)",
        f"map<string, struct<{_BAR_SCHEMA}>>",
        _extract_bar_strings,
        [BAR_FIELDS[price] for price in BAR_PRICES],
    ),
    ECON: _FeedLayout(
        "observations",
        "array<struct<date: string, value: string>>",
        drop_missing_observations,
        ["value"],
    ),
}


def cast_staging_types(raw_entry: Column, dataset: Dataset) -> Column:
    """Cast an entry to the raw table's types; null if any field is malformed or out of range."""
    dtypes = {name: dataset.raw_schema[name] for name in ("date", *dataset.raw_values)}
    joined_fields = concat_ws("|", *(raw_entry[name] for name in dtypes))
    typed = struct(
        *(raw_entry[name].try_cast(dtype).alias(name) for name, dtype in dtypes.items())
    )

    def null_if_incomplete(entry: Column) -> Column:
        return when(reduce(and_, (entry[name].isNotNull() for name in dtypes)), entry)

    return when(
        joined_fields.rlike(_DATE_AND_NUMBERS_PATTERN),
        evaluate_once(typed, null_if_incomplete),
    )


def parse_document(body: Column, dataset: Dataset) -> Column:
    """Parse a document into a struct of ``status`` and typed ``entries``.

    The status is ok, invalid_json, invalid_entry or empty. ``entries`` is null unless it is ok.
    """
    layout = _FEED_LAYOUTS[dataset]

    def cast_entries(member: Column) -> Column:
        return transform(
            layout.entries(member), lambda entry: cast_staging_types(entry, dataset)
        )

    def classify_missing_entries(members: Column) -> Column:
        return (
            when(members.isNull(), "invalid_json")
            .when(map_contains_key(members, layout.member), "invalid_entry")
            .otherwise("empty")
        )

    def validate_entries(entries: Column) -> Column:
        status_expr = (
            when(
                entries.isNull(),
                evaluate_once(parse_object_members(body), classify_missing_entries),
            )
            .when(exists(entries, lambda entry: entry.isNull()), "invalid_entry")
            .when(size(entries) == 0, "empty")
            .otherwise("ok")
        )
        return evaluate_once(
            status_expr,
            lambda status: struct(
                status.alias("status"), when(status == "ok", entries).alias("entries")
            ),
        )

    quoted_body = quote_numbers(body, layout.decimal_fields)
    document = parse_typed_member(quoted_body, layout.member, layout.kind)
    return evaluate_once(
        evaluate_once(document[layout.member], cast_entries), validate_entries
    )


def render_document(entries: Column, dataset: Dataset) -> Column:
    """Serialize typed entries with distinct dates to feed JSON. Inverse of ``parse_document``."""
    fields = BAR_FIELDS if dataset is STOCKS else {"date": "date", "value": "value"}

    def to_string_struct(entry: Column) -> Column:
        return struct(
            *(entry[name].cast("string").alias(key) for name, key in fields.items())
        )

    member = transform(entries, to_string_struct)
    if dataset is STOCKS:
        member = map_from_arrays(entries["date"].cast("array<string>"), member)
    return to_json(struct(member.alias(_FEED_LAYOUTS[dataset].member)))


def flatten(documents: DataFrame, dataset: Dataset) -> DataFrame:
    """Explode a dataset's documents into one row per entry, with the document's ``status``.

    An invalid or empty document yields one row with null date and values, so a single pass produces
    both the rows to load and the files to quarantine. Columns other than ``body`` pass through.
    """
    key = col("object_key")
    parsed = documents.filter(is_dataset_document(key, dataset.name)).select(
        *(name for name in documents.columns if name != "body"),
        entity_id_from_path(key).alias(dataset.entity),
        run_date_from_path(key).alias("extract_date"),
        inline(array(parse_document(col("body"), dataset))),
    )
    return parsed.select("*", inline_outer("entries")).drop("entries")


def extract_valid_rows(documents: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row per entry in a dataset's valid documents."""
    return flatten(documents, dataset).filter(col("status") == "ok").drop("status")


def validate_documents(documents: DataFrame) -> DataFrame:
    """Return each object's validation status and the number of rows it would load."""
    key, body = col("object_key"), col("body")

    def summarize(dataset: Dataset) -> Column:
        return evaluate_once(
            parse_document(body, dataset),
            lambda parsed: struct(
                lit(dataset.name).alias("dataset"),
                entity_id_from_path(key).alias("entity_id"),
                parsed["status"].alias("status"),
                array_size(parsed["entries"]).cast("bigint").alias("n_rows"),
            ),
        )

    summary = coalesce(
        *(when(is_dataset_document(key, d.name), summarize(d)) for d in DATASETS)
    )
    n_bytes = octet_length(body).cast("bigint").alias("n_bytes")
    objects = documents.select(key, inline(array(summary)), n_bytes)
    return objects.fillna({"status": "skipped", "n_rows": 0})
