import random
import re
from collections import Counter

import pytest

from marketmart.llm import quality_rules as rules
from marketmart.llm.queries import read_table, rule_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_rows

CLEAN_TEXT = generate_text(0, 80)
FAILING_TEXT_BY_RULE = {
    "too_few_words": "only these four words",
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT[:200]}",
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "repeated_lines": "\n".join(
        f"read more here\n{generate_text(n, 2)}" for n in range(9)
    ),
    "word_length": " ".join(word * 5 for word in CLEAN_TEXT.split()),
    "few_letters": generate_text(1, 80, "0123456789a"),
    "shouting": CLEAN_TEXT.upper(),
    "bullet_lines": "\n".join(f" • {word}" for word in CLEAN_TEXT.split()),
    "ellipsis_lines": "...\n".join(generate_text(n, 9) for n in range(9)),
}


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    docs_df = make_documents_df(
        spark,
        list(
            enumerate(
                [*FAILING_TEXT_BY_RULE.values(), CLEAN_TEXT, generate_text(2, 20)]
            )
        ),
    )
    return rules.build_metrics_table(
        docs_df, str(tmp_path_factory.mktemp("rules") / "ledger")
    )


def test_text_metrics_match_brute_force(spark):
    rng, fragments = random.Random(1), ["a ", "a ", "b ", "b\n", "é#\t", "\n", "a\r\n"]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(120)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        generate_text(3, 60_000, "ab"),
    ]
    texts += [generate_text(4, 60_000).replace(" ", "\n")]
    rows = [*enumerate(texts), (0, "x"), (0, "x"), (None, "x y")]
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    actual = collect_sorted_rows(
        rules.compute_text_metrics(make_documents_df(spark, rows)), *columns
    )
    assert Counter(actual) == Counter(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )


def test_partial_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many n-grams, about ten pairs collide on 32 bits of their hashes.
    passage = generate_text(5, 7)
    docs_df = make_documents_df(
        spark, [(1, f"{passage} {generate_text(6, 300_000)} {passage}")]
    )
    assert collect_sorted_rows(
        rules.compute_text_metrics(docs_df), "n_repeat_words"
    ) == [(14,)]


def test_each_violation_fails_only_its_own_rule(ledger):
    actual = collect_sorted_rows(
        rules.apply_policy(ledger), "doc_id", "failed_rules", "kept"
    )
    assert [row[1:] for row in actual] == [
        ([rule], False) for rule in FAILING_TEXT_BY_RULE
    ] + [([], True)] * 2


def test_policies_and_ablations_need_only_metrics_table(ledger):
    def count_kept(policy):
        return rules.apply_policy(ledger, policy).where("kept").count()

    assert [
        count_kept(policy) for policy in (rules.BASE, rules.STANDARD, rules.STRICT)
    ] == [9, 2, 1]
    ablations = {
        row.rule: row for row in rules.compute_rule_ablations(ledger).collect()
    }
    assert ablations["shouting"][1:] == (True, 1, 2, 3, 180)
    assert (ablations["short"].in_policy, ablations["short"].n_kept_if_switched) == (
        False,
        1,
    )


def test_sole_failed_rule_is_reported_with_dropped_row_count(spark):
    texts = [
        CLEAN_TEXT,
        CLEAN_TEXT.upper(),
        CLEAN_TEXT.upper(),
        FAILING_TEXT_BY_RULE["symbols"],
        FAILING_TEXT_BY_RULE["symbols"].upper(),
    ]
    result_df = rules.with_sole_failed_rule(
        rules.build_metrics_table(make_documents_df(spark, list(enumerate(texts))))
    )
    assert collect_sorted_rows(result_df, "doc_id", "sole_rule", "n_rescued") == [
        (0, None, None),
        (1, "shouting", 2),
        (2, "shouting", 2),
        (3, "symbols", 1),
        (4, None, None),
    ]


def test_empty_input_produces_empty_metrics_table(spark):
    metrics_df = rules.build_metrics_table(make_documents_df(spark, []))
    assert rules.apply_policy(rules.with_sole_failed_rule(metrics_df)).isEmpty()
    assert set(
        collect_sorted_rows(
            rules.compute_rule_ablations(metrics_df),
            "n_failed",
            "words_kept_if_switched",
        )
    ) == {(0, 0)}


def test_text_metrics_plan_has_no_shuffle_or_python_udf(spark, sample_data, capsys):
    rules.compute_text_metrics(
        read_table(spark, str(sample_data / "sf0.001"))
    ).explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)


def test_rule_verdicts_match_sample_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    labeled_df = rule_verdicts(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rate = labeled_df.toPandas().groupby("quality").kept.mean()
    assert pass_rate[0] < 0.05 and pass_rate[1] > 0.95
