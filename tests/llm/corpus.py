"""Helpers for building small synthetic test corpora."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit

from marketmart.runtime import create_local_df

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "document text_hash key size n copies fingerprint score found lines kept a.b".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "12 34 %",
    "ÀÉ İ ß ΟΔΟΣ 漢字 🙂\xa0x\0y",
]


def make_documents_df(spark, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding conflicting columns."""
    docs_df = create_local_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return docs_df.select(
        "*", length("text").cast("bigint").alias("n_chars"), *extra_columns
    ).coalesce(3)


def generate_text(seed, n_words: int, alphabet: str = "etaoinshrdlu") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)
