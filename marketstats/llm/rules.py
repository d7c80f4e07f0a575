"""Quality rules as a ledger: each rule is evaluated once per document and stored as one bit.

``measure`` reads the texts once and gives the measurements; ``with_failures`` turns them into a
bitmask of failed rules. Policies are versioned sets of rules: applying another policy, or asking
what one rule costs (``ablation``), is bit arithmetic over the stored masks and never reads the
texts again.

A null or empty text has zero for every measurement and fails ``few_words``. Repeated rows are
judged alike, each for itself.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstats.llm.text import (
    Words,
    batch_words,
    covered,
    distinct_counts,
    inner_windows,
    repeated_in_document,
    span_hashes,
    sums,
    window_hashes,
)

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# One bit per rule, in this order; new rules go at the end so that stored masks stay valid.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "20 * n_symbols > word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "10 * n_capitals > 4 * n_letters",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}

# Versioned policies: the rules a kept document has to pass.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "2024-1": tuple(RULES),
}

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(SYMBOLS)] = True
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[65:91] = True
_LETTER = _CAPITAL | np.roll(_CAPITAL, 32)


def line_counts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per document, the lines that hold a word and how many of them equal an earlier line."""
    data, offsets = words.data, words.text_offsets
    starts = np.union1d(offsets[:-1], np.flatnonzero(data == 10) + 1)
    starts = starts[starts < data.size]
    bounds = np.append(starts, data.size)
    ends = bounds[1:] - (data[bounds[1:] - 1] == 10)
    holds_word = np.diff(np.searchsorted(words.starts, bounds)) > 0
    starts, ends = starts[holds_word], ends[holds_word]
    lines = np.searchsorted(starts, offsets)
    count = np.diff(lines)
    return count, count - distinct_counts(span_hashes(words.prefix, starts, ends), lines)


def measurements(words: Words) -> dict[str, np.ndarray]:
    """The measurements of each document, by name."""
    data, offsets = words.data, words.text_offsets
    length = np.zeros(data.size + 1, dtype=np.int8)
    length[words.starts] += 1
    length[words.ends] -= 1
    in_word = np.cumsum(length[:-1], dtype=np.int8) > 0
    windows = inner_windows(words.offsets, REPEAT_WINDOW)
    repeated = repeated_in_document(
        window_hashes(words.hashes, REPEAT_WINDOW)[windows], np.searchsorted(windows, words.offsets)
    )
    lines, repeated_lines = line_counts(words)
    return {
        "n_words": words.counts,
        "word_chars": sums(in_word & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": sums(_SYMBOL[data], offsets),
        "n_dup_lines": repeated_lines,
        "n_repeat_words": sums(covered(windows[repeated], REPEAT_WINDOW, words.hashes.size), words.offsets),
        "n_lines": lines,
        "n_letters": sums(_LETTER[data], offsets),
        "n_capitals": sums(_CAPITAL[data], offsets),
    }


def measure(text: str | Column) -> Column:
    """A struct of the ``MEASURES`` of a text column, all bigint."""

    @F.arrow_udf(", ".join(f"{name} bigint" for name in MEASURES))
    def measured(texts: pa.Array) -> pa.Array:
        found = [measurements(words) for _, _, words in batch_words(texts)]
        columns = [
            np.concatenate([x[name] for x in found] or [np.empty(0)]).astype(np.int64) for name in MEASURES
        ]
        return pa.StructArray.from_arrays([pa.array(x) for x in columns], list(MEASURES))

    return measured(text)


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def ledger(documents: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failures``, one bit per failed rule, for each document."""
    measured = documents.select("doc_id", measure("text").alias("measured")).select("doc_id", "measured.*")
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    return measured.withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits))


def passes(policy: str, failures: str | Column = "failures") -> Column:
    """Whether a stored mask passes every rule of a policy."""
    failures = F.col(failures) if isinstance(failures, str) else failures
    return failures.bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(judged: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    The ledger is first reduced to a count per distinct mask, at most two to the number of rules.
    """
    own = mask(POLICIES[policy])
    counts = judged.groupBy(F.col("failures").bitwiseAND(F.lit(own)).alias("failures")).count()
    rules = F.explode(
        F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).alias("bit")) for r in POLICIES[policy]])
    )
    failed = F.col("failures").bitwiseAND(F.col("bit")) != 0
    return (
        counts.select("failures", "count", rules.alias("r"))
        .select("failures", "count", "r.*")
        .groupBy("rule")
        .agg(
            F.sum(F.when(failed, F.col("count")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("failures") == F.col("bit"), F.col("count")).otherwise(0)).alias("only_this_rule"),
        )
    )
