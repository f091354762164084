"""Raw zone object keys and dimension surrogate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    format_string,
    lit,
    md5,
    replace,
    split_part,
    substring_index,
)

from marketmart.functions.dates import parse_strict_date

# Hashed in place of nulls, which concat_ws would otherwise skip, causing key collisions.
NULL_KEY_PLACEHOLDER = "_null_"


def raw_object_key(dataset: Column, run_date: Column, entity_id: Column) -> Column:
    """Build the object key ``raw/<dataset>/<run date>/<entity>.json``."""
    return format_string(
        "raw/%s/%s/%s.json", dataset, run_date.cast("string"), entity_id
    )


def is_dataset_document(object_key: Column, dataset_name: str) -> Column:
    return object_key.startswith(f"raw/{dataset_name}/") & object_key.endswith(".json")


def entity_id_from_path(object_key: Column) -> Column:
    """Extract the file name with any ``.json`` removed, preserving dots in share class symbols."""
    return replace(substring_index(object_key, "/", -1), lit(".json"), lit(""))


def run_date_from_path(object_key: Column) -> Column:
    """Parse the run date segment of an object key; null if it is not a valid date."""
    return parse_strict_date(split_part(object_key, lit("/"), lit(3)))


def surrogate_key(*columns: Column) -> Column:
    """Return the MD5 hash of the columns, cast to strings and joined by hyphens."""
    string_cols = [
        coalesce(column.cast("string"), lit(NULL_KEY_PLACEHOLDER)) for column in columns
    ]
    return md5(concat_ws("-", *string_cols))
