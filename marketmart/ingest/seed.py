"""Parse the manually maintained company seed file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    regexp_extract_all,
    replace,
    when,
    zip_with,
)

from marketmart.schemas import COMPANY

HEADER = ",".join(COMPANY)

# Spark's CSV reader accepts unclosed quotes and trims text after a closing quote, so lines are
# parsed with a regex. A field is an optional quoted part followed by any text up to the next comma.
_FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)"|(?!"))([^,]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(COMPANY) - 1}}}\z"


def parse_seed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split CSV lines into company records and malformed lines, skipping headers and empty lines.

    Text is preserved verbatim, including after a closing quote. Empty fields become null, whether
    quoted or not.
    """
    line = col("line_text")
    records = lines.filter(~line.isin("", HEADER))
    terminated_line = concat(line, lit(","))
    parts = [
        regexp_extract_all(terminated_line, lit(f"{_FIELD_PATTERN},"), group)
        for group in (1, 2)
    ]
    parsed = records.filter(line.rlike(_RECORD_PATTERN)).select(
        zip_with(*parts, _value).alias("fields")
    )
    companies = parsed.select(
        *(get("fields", i).alias(name) for i, name in enumerate(COMPANY))
    )
    return companies, records.filter(~line.rlike(_RECORD_PATTERN))


def _value(quoted: Column, plain: Column) -> Column:
    text = concat(replace(quoted, lit('""'), lit('"')), plain)
    return when(text != "", text)
