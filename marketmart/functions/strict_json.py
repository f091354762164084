"""Standards-compliant JSON parsing on top of ``from_json``."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    transform,
    when,
)

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_END_SENTINEL = "end of the marketmart envelope"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, however many times ``func`` references it."""
    return transform(array(expr), lambda x: func(x))[0]


def parse_object_members(text: Column) -> Column:
    """Parse top-level members into a string map; null unless ``text`` is one valid JSON object."""
    return _parse_exactly_one(text, "map<string,string>")


def parse_typed_member(text: Column, name: str, data_type: str) -> Column:
    """Parse one typed member into a struct; null unless ``text`` is one schema-matching object."""
    return _parse_exactly_one(
        text, f"struct<`{name}`: {data_type}, `{_END_SENTINEL}`: string>"
    )


def get_string_member(text: Column, name: str) -> Column:
    """Return the decoded string for a top-level key, or null if the value is not a string."""
    value = from_json(text, f"`{name}` variant")[name]
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def quote_numbers(text: Column, names: Sequence[str]) -> Column:
    """Quote the given keys' numeric values, which Spark otherwise reads as 15-digit doubles."""
    key_pattern = "|".join(map(re.escape, names))
    return regexp_replace(
        text, rf'("(?:{key_pattern})"\s*+:\s*+)({_NUMBER_PATTERN})', '$1"$2"'
    )


def _parse_exactly_one(text: Column, data_type: str) -> Column:
    # from_json ignores anything after the first value. Wrap the input in an array that must end
    # with a sentinel, so trailing text either causes a syntax error or displaces the sentinel.
    envelope = concat(lit('{"items":['), text, lit(f',{{"{_END_SENTINEL}":""}}]}}'))

    def extract_single_item(parsed: Column) -> Column:
        items = parsed["items"]
        ends_with_sentinel = (size(items) == 2) & get(items, 1)[
            _END_SENTINEL
        ].isNotNull()
        return when(parsed["corrupt"].isNull() & ends_with_sentinel, get(items, 0))

    return evaluate_once(
        from_json(envelope, f"items array<{data_type}>, corrupt string", _OPTIONS),
        extract_single_item,
    )
