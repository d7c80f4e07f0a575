"""Periodic runs of words against brute force. All texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from marketstats.llm import loops, queries
from marketstats.llm.text import batch_words


def expected_runs(words, least):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least, 2 * period):
                own = words[start : start + length]
                if not any(own[d:] == own[:-d] for d in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda x: (x[0], x[2]))


def made_up(pick):
    words = pick.choices("abcd"[: pick.randint(1, 4)], k=pick.randint(0, 60))
    if words and pick.random() < 0.5:
        first = pick.randrange(len(words))
        period = min(pick.randint(1, 10), len(words) - first)
        words = words[:first] + [words[first + i % period] for i in range(len(words) - first)]
    return words


def test_lyndon_words_equal_their_definition():
    pick = random.Random(1)
    for _ in range(1000):
        text = pick.choices([1, 2, 3][: pick.randint(1, 3)], k=pick.randint(1, 14))
        text = [sorted(set(text)).index(x) + 1 for x in text]
        expected = []
        for i in range(len(text)):
            ends = [e for e in range(i + 1, len(text) + 1) if all(text[i:e] < text[k:e] for k in range(i + 1, e))]
            expected.append(max(ends) - i)
        assert loops.lyndon_lengths(np.array([0, *text, 0]))[1:-1].tolist() == expected


@pytest.mark.parametrize("least", [4, 12])
def test_runs_equal_brute_force(least):
    pick = random.Random(2)
    for _ in range(600):
        texts = [made_up(pick) for _ in range(pick.randint(1, 4))]
        for first, end, words in batch_words(pa.array([" ".join(x) for x in texts])):
            expected = []
            for offset, own in zip(words.offsets, texts[first:end], strict=False):
                expected += [[start + offset, *rest] for start, *rest in expected_runs(own, least)]
            assert loops.find_runs(words, least).tolist() == expected


def test_one_period_is_left_of_each_run(spark):
    loop = " ".join(["on", "and"] * 5000)
    rows = [(1, f"it went {loop}\ton end", "x"), (2, "one two three", "x"), (3, None, "x"), (4, "", "x"), (2, loop, "x")]
    texts = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    found = texts.select(loops.collapse("text").alias("f")).select("f.*").collect()
    assert [r.text for r in found] == ["it went on and end", "one two three", "", "", "on and"]
    assert [list(map(tuple, r.runs)) for r in found] == [[(2, 10_001, 2)], [], [], [], [(0, 10_000, 2)]]
    longest = queries.text_runs(texts).where("n_runs > 0").select("start", "length", "period", "exponent_milli")
    assert sorted(map(tuple, longest.collect())) == [(0, 10_000, 2, 5_000_000), (2, 10_001, 2, 5_000_500)]
    assert queries.text_runs(texts.limit(0)).count() == 0
