from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from marketmart.llm.texts import BATCH_SETTING
from marketmart.runtime import materialize
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import collect_sorted_rows

FOOTER = generate_text("footer", 8)


def test_each_stage_processes_previous_stage_output(spark, either_join):
    rows = [
        (n, f"{generate_text(n, 300)}\n{FOOTER}", "en", "ab"[n >= 14])
        for n in range(10, 30)
    ]
    rows += [(30, generate_text(10, 300).upper(), "en", "a"), rows[1]]
    rows += [
        (1, None, "en", "a"),
        (2, "12 34", "en", None),
        (3, "漢字だけの文", None, "a"),
    ]
    input_df = docs_df = make_documents_df(spark, rows)
    outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_df.dtypes
        outputs.append(collect_sorted_rows(docs_df, "doc_id", "text", "source"))
    language_filtered, cleaned, deduplicated, mixed = outputs

    assert [row[0] for row in language_filtered] == sorted([*range(10, 31), 11])
    assert len(cleaned) == 22 and [row[0] for row in cleaned if FOOTER in row[1]] == [
        29
    ]
    assert [row[0] for row in deduplicated] == list(range(10, 30))
    assert set(mixed) <= set(deduplicated) and Counter(row[2] for row in mixed) == {
        "a": 12,
        "b": 8,
    }
    encoded_df = corpus_pipeline.encode(spark, docs_df, "")
    assert collect_sorted_rows(
        encoded_df.filter("length(ids) = 4 * n_tokens"), "doc_id"
    ) == [r[:1] for r in mixed]


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 50), None, None)]])
def test_pipeline_handles_empty_and_single_document_input(spark, tmp_path, rows):
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "ids",
    ]
    assert result_df.count() == len(rows)


def test_arrow_batch_size_is_bounded(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"n_bytes": [batch.nbytes], "n_rows": [len(batch)]})

    spark.conf.unset(BATCH_SETTING)
    corpus_pipeline.keep_known_languages(
        spark, make_documents_df(spark, [(1, FOOTER, "en", "a")]), ""
    )
    texts_df = spark.range(0, 2000, 1, 1).selectExpr(
        "rpad(string(id), 10000, 'a') AS text"
    )
    n_bytes, n_rows = zip(
        *texts_df.mapInArrow(measure_batches, "n_bytes bigint, n_rows bigint").collect()
    )
    assert max(n_bytes) < 3 * 2**20 and sum(n_rows) == 2000
