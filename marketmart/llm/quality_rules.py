"""Heuristic quality rules, kept as a ledger of measurements and failure bits.

The texts are read once, by built-in functions alone, and the ledger is stored. A policy is a mask
over its bits, so applying another one, or asking what a rule is worth, never reads a text again.
The thresholds follow Rae et al. (2021) where they give one.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    broadcast,
    btrim,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from marketmart.llm.texts import WORD_PATTERN, document_id, text_or_empty
from marketmart.runtime import materialize

WINDOW_WORDS = 5

# When each rule fails. A rule's place is its bit in stored ledgers, so only ever append.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 20 * word_chars",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "ellipsis_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "short": "n_words < 50",
    "unusual_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
}
RULE_BITS = {rule: 1 << place for place, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A named choice of rules; a document that fails any of them goes."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def violations(self) -> Column:
        return col("failures").bitwiseAND(self.mask)


BASE = Policy("base-1", ("too_few_words", "repeated_passages"))
STANDARD = Policy(
    "standard-1",
    BASE.rules
    + ("symbols", "repeated_lines", "word_length", "few_letters", "shouting")
    + ("bullet_lines", "ellipsis_lines"),
)
STRICT = Policy("strict-1", STANDARD.rules + ("short", "unusual_word_length"))


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id`` and counts over its whole text; all zero for a null or blank one.

    Lines count only if they hold a word. ``n_dup_lines`` are those equal to an earlier one, and
    ``n_repeat_words`` are the words in five-word windows that occur twice or more.
    """
    words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = docs.select(document_id(), text_or_empty()).withColumns(
        {"words": words, "lines": lines}
    )

    def chars(strings: Column) -> Column:
        return length(concat_ws("", strings))

    def chars_matching(pattern: str) -> Column:
        return chars(regexp_extract_all("text", lit(pattern), 0))

    def lines_where(test: Callable[[Column], Column]) -> Column:
        return size(F.filter("lines", lambda line: test(btrim(line, lit(" \t\r")))))

    words, lines = col("words"), col("lines")
    counts = {
        "n_words": size(words),
        "word_chars": chars(words),
        "n_symbols": chars_matching("[#*$%&|<>]+"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "dup_line_chars": chars(lines) - chars(array_distinct(lines)),
        "n_letters": chars(words) - chars_matching(r"[^\x20\x09-\x0D\p{L}\p{M}]+"),
        "n_capitals": chars_matching(r"\p{Lu}+"),
        "n_bullet_lines": lines_where(lambda line: line.substr(1, 1).isin(*"-*•‣◦")),
        "n_ellipsis_lines": lines_where(
            lambda line: line.endswith("...") | line.endswith("…")
        ),
    }
    return parts.select(
        "doc_id", *(n.cast("bigint").alias(name) for name, n in counts.items())
    )


def build_metrics_table(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Store the measurements and the ``failures`` bits, in a new folder or in scratch space."""
    bits = [
        expr(fails).cast("bigint") * RULE_BITS[rule] for rule, fails in RULES.items()
    ]
    ledger = compute_text_metrics(docs).withColumn(
        "failures", reduce(operator.add, bits)
    )
    if path is None:
        return materialize(ledger)
    ledger.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``policy``'s version, whether each row is ``kept``, and its ``failed_rules``."""
    named = [
        when(policy.violations().bitwiseAND(bit) != 0, rule)
        for rule, bit in RULE_BITS.items()
    ]
    return ledger.withColumns(
        {
            "policy": lit(policy.version),
            "kept": policy.violations() == 0,
            "failed_rules": array_compact(array(*named)),
        }
    )


def compute_rule_ablations(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """What each rule is worth: how many rows fail it, and what is kept if it alone is switched.

    A rule of the policy is switched off, and any other on. All come from one pass over the bits.
    """
    failures, outcomes = col("failures"), []
    for rule, bit in RULE_BITS.items():
        kept = failures.bitwiseAND(policy.mask ^ bit) == 0
        words = coalesce(F.sum(when(kept, col("n_words"))), lit(0))
        outcomes.append(
            struct(
                lit(rule).alias("rule"),
                lit(rule in policy.rules).alias("in_policy"),
                count_if(failures.bitwiseAND(bit) != 0).alias("n_failed"),
                count_if(policy.violations() == 0).alias("n_kept"),
                count_if(kept).alias("n_kept_if_switched"),
                words.alias("words_kept_if_switched"),
            )
        )
    return ledger.agg(array(*outcomes).alias("outcomes")).select(inline("outcomes"))


def with_sole_failed_rule(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``sole_rule`` that alone drops a row, and the ``n_rescued`` rows if it were off.

    Both are null for a row that is kept or fails several rules.
    """
    gain = (col("n_kept_if_switched") - col("n_kept")).alias("n_rescued")
    per_rule = compute_rule_ablations(ledger, policy).select(
        col("rule").alias("sole_rule"), gain
    )
    sole_rule = coalesce(
        *(when(policy.violations() == b, rule) for rule, b in RULE_BITS.items())
    )
    named = ledger.drop("n_rescued").withColumn("sole_rule", sole_rule)
    return named.join(broadcast(per_rule), "sole_rule", "left")


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate a value once, where a lambda that named it would do so for every element."""
    return transform(array(value), body)[0]


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """The items whose key is also another's. Sorting the items must bring equal keys together."""

    def beside_an_equal(ordered: Column) -> Column:
        def recurs(item: Column, place: Column) -> Column:
            before, after = (key(get(ordered, place + step)) for step in (-1, 1))
            return (key(item) == before) | (key(item) == after)

        return F.filter(ordered, recurs)

    return _evaluate_once(sort_array(items), beside_an_equal)


def _count_repeated_words(words: Column) -> Column:
    """Count within the row. Only windows whose hashes recur are compared by their words."""
    n_windows = size(words) - (WINDOW_WORDS - 1)

    def window(at: Column) -> Column:
        passage = concat_ws(" ", F.slice(words, at, WINDOW_WORDS))
        return struct(passage.alias("passage"), at.alias("at"))

    def covered(starts: Column) -> Column:
        gaps = transform(starts, lambda at, place: at - get(starts, place - 1))
        return aggregate(gaps, lit(0), lambda n, gap: n + least(gap, lit(WINDOW_WORDS)))

    def confirmed(hashes: Column) -> Column:
        # Half a hash above a window's place makes one number, which sorts far faster than a struct.
        marks = transform(hashes, lambda hashed, place: shiftleft(hashed, 32) + place)
        suspects = _items_with_duplicate_keys(marks, lambda mark: shiftright(mark, 32))
        starts = transform(suspects, lambda mark: pmod(mark, 2**32).cast("int") + 1)
        repeats = _items_with_duplicate_keys(
            transform(starts, window), lambda found: found["passage"]
        )
        any_recur = size(array_distinct(hashes)) < n_windows
        return when(
            any_recur, _evaluate_once(sort_array(repeats["at"]), covered)
        ).otherwise(0)

    every_start = sequence(lit(1), n_windows)
    hashes = transform(
        every_start, lambda at: xxhash64(F.slice(words, at, WINDOW_WORDS))
    )
    return when(n_windows > 1, _evaluate_once(hashes, confirmed)).otherwise(0)
