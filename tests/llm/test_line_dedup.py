import random
from collections import defaultdict

import duckdb
import pytest

from marketmart.llm import line_dedup
from marketmart.llm.queries import repeated_lines
from marketmart.llm.texts import wrap_documents, text_or_empty
from marketmart.plain_sql import plain_sql
from marketmart.runtime import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows

FOOTER = "Follow us for more news"


def reference_line_dedup(rows, select_owner):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    owner_by_line = {
        k: select_owner(ids)
        for k, ids in doc_ids_by_line.items()
        if len(k) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


@pytest.mark.parametrize(
    "keep, pick, filter_bytes", [("last", max, 2**20), ("first", min, 8)]
)
def test_dedup_matches_reference_for_any_filter_size(spark, keep, pick, filter_bytes):
    rng = random.Random(1)
    line_pool = [
        FOOTER,
        f"\t{FOOTER.upper()} \r",
        f"{FOOTER}\xa0",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ]
    line_pool += [generate_text(n, 6) for n in range(150)]
    rows = [(n, "\n".join(rng.choices(line_pool, k=5))) for n in range(10, 90)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        *[(95, generate_text("own", 9))] * 3,
        (None, "\n".join(line_pool[:7])),
    ]
    rows += [(n, "\n".join(line_pool[:7])) for n in (96, 97, 98)]
    rows += [(96, f"another text\n{FOOTER}"), (9, f"{FOOTER}\nshort\n" * 30_000)]
    rule = line_dedup.LineDedupRule(keep=keep)
    result_df = line_dedup.dedup_lines(
        make_documents_df(spark, rows), rule, filter_bytes
    ).drop("document")
    assert sorted(collect_sorted_rows(result_df), key=repr) == sorted(
        reference_line_dedup(rows, pick), key=repr
    )


def test_candidate_lines_include_few_false_positives(spark):
    lines = [generate_text(n, 30) for n in range(2700)]
    rows = [(n, "\n".join([FOOTER, *lines[n::300]])) for n in range(300)]
    texts_df = materialize(
        wrap_documents(make_documents_df(spark, rows), text_or_empty()).drop("document")
    )
    assert 300 <= line_dedup.find_candidate_lines(texts_df, 20, 2**20).count() < 400


def test_drop_repeated_lines_preserves_schema_and_nulls(spark):
    rows = [(1, None), (2, FOOTER), (3, f"{FOOTER}\nmine"), (4, FOOTER)]
    docs_df = make_documents_df(spark, rows)
    cleaned_df = line_dedup.drop_repeated_lines(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "n_chars", "lines") == [
        (1, None, None, "extra"),
        (2, FOOTER, 23, "extra"),
        (3, "mine", 4, "extra"),
        (4, "", 0, "extra"),
    ]


def test_repeated_lines_matches_reference_sql_on_sample_data(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(plain_sql("repeated_lines")).to_arrow_table()
    assert_same_rows(repeated_lines(spark, str(data_dir)), expected)
