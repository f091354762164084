"""CLI tests. The texts, email address and key are synthetic."""

import os

import pytest

from marketmart.llm.cli import main
from marketmart.runtime import create_local_df
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import collect_sorted_rows

NOTICE = "Licensed under the MIT License."
ROWS = [
    (1, f"{generate_text(1, 60)}\n\n{NOTICE}", "en", "a"),
    (2, f"{generate_text(1, 60)}\n\n{NOTICE}", "en", "a"),
    (3, f"{generate_text(3, 30)} kim@example.org", "en", "b"),
    (4, "12 34", None, "b"),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a command on the documents or a prior output and reads the result."""
    docs_df = make_documents_df(spark, ROWS).selectExpr(
        "*", "source AS repo", "string(doc_id) AS path"
    )
    docs_df.write.parquet(f"{tmp_path}/docs")

    def run_command(name: str, *options, input_name: str = "docs"):
        main(
            [name, f"{tmp_path}/{input_name}", f"{tmp_path}/{name}", *map(str, options)]
        )
        return spark.read.parquet(f"{tmp_path}/{name}")

    return run_command


def test_trained_models_are_saved_and_loaded_for_inference(spark, run, tmp_path):
    run("learn-languages")
    filtered_df = run("keep-languages", "--model", tmp_path / "learn-languages")
    assert collect_sorted_rows(filtered_df, "doc_id") == [(1,), (2,), (3,)]

    labels_df = create_local_df(
        spark, [(1, 1), (4, 0)], {"doc_id": "bigint", "quality": "int"}
    )
    labels_df.write.parquet(f"{tmp_path}/labels")
    run("learn-quality", "--labels", tmp_path / "labels")
    scores = dict(
        collect_sorted_rows(run("score", "--model", tmp_path / "learn-quality"))
    )
    assert scores[2] > scores[4]


def test_cli_options_are_passed_to_operators(spark, run, tmp_path):
    cleaned_df = run("drop-lines", "--min-documents", 2, "--keep", "last")
    assert collect_sorted_rows(cleaned_df.filter("doc_id < 3"), "doc_id", "text") == [
        (1, ""),
        ROWS[1][:2],
    ]
    assert collect_sorted_rows(run("drop-copies"), "doc_id") == [(1,), (3,), (4,)]
    assert collect_sorted_rows(
        run("scan-licenses").filter("license = 'MIT'"), "doc_id"
    ) == [(1,), (2,)]

    run("measure")
    decisions_df = run("judge", "--policy", "strict-1", input_name="measure")
    assert collect_sorted_rows(decisions_df.filter("kept"), "doc_id") == [(1,), (2,)]

    (tmp_path / "key").write_text("made up")
    pseudonymized_df = run("disguise", "--key-file", tmp_path / "key").filter(
        "size(spans) > 0"
    )
    assert collect_sorted_rows(
        pseudonymized_df.selectExpr("doc_id", "contains(text, 'kim@')")
    ) == [(3, False)]

    (tmp_path / "weights.json").write_text('{"b": 1}')
    mixed_df = run("mix", "--weights", tmp_path / "weights.json", "--max-epochs", 2)
    assert collect_sorted_rows(mixed_df, "doc_id") == [(3,), (3,), (4,), (4,)]

    schema = {"vec_id": "bigint", "embedding": "array<double>", "label": "int"}
    vectors_df = create_local_df(
        spark, [(1, [3.0, 4.0], 0), (2, [4.0, 3.0], 0)], schema
    )
    vectors_df.write.parquet(f"{tmp_path}/vectors")
    components_df = run("group-vectors", "--threshold", 0.97, input_name="vectors")
    assert collect_sorted_rows(components_df, "vec_id", "component_id") == [
        (1, 1),
        (2, 2),
    ]


def test_encode_decode_round_trips_and_refuses_to_overwrite_output(run):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    run("encode", "--tokenizer", tokenizer_path)
    decoded_df = run("decode", "--tokenizer", tokenizer_path, input_name="encode")
    assert collect_sorted_rows(decoded_df, "doc_id", "decoded") == [
        row[:2] for row in ROWS
    ]
    with pytest.raises(SystemExit, match="exists already"):
        run("encode", "--tokenizer", tokenizer_path)
