"""Language identification by prediction by partial matching (PPM).

Each language has a context tree over the bytes of its texts: how often each byte followed the
one, two and three bytes before it. A byte's probability in a context is its share of the
counts; an escape probability, from the number of different bytes seen there, passes the rest on
to the next shorter context. With the statistics frozen, a text's code length under a language is
the sum of table entries, and the language that codes a text shortest is predicted.

The tree of all languages is flattened into one table of at most ``TABLE_CELLS`` entries; the
rarest contexts give way to their shorter ones. It is learned from whole texts of at most about
``MOST_TEXTS`` labelled documents a language.

A text that is null or has no letter is ``und`` with score 0. Labels that are null teach nothing.
Ties go to the label first in order. Without any labelled text, every document is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstats.llm.text import LOWER, sums, text_pieces

ORDER = 3
MOST_TEXTS = 5000
TABLE_CELLS = 1 << 23
UNKNOWN = "und"

_SPACE = 32
_UNITS = 256  # code lengths are kept in this fraction of a bit


class LanguageModel(NamedTuple):
    """``codes`` maps bytes to symbols, ``contexts`` three symbols to a tree node, and
    ``lengths[language, node * symbols + symbol]`` is the code length."""

    languages: list[str]
    codes: np.ndarray
    contexts: np.ndarray
    lengths: np.ndarray


def _before(data: np.ndarray, offsets: np.ndarray, back: int) -> np.ndarray:
    """The byte ``back`` places before each one in its text; before a text come spaces."""
    out = np.empty_like(data)
    out[back:] = data[:-back]
    for i in range(back):
        at = offsets[:-1] + i
        out[at[at < offsets[1:]]] = _SPACE
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of (language, four bytes in a row) in each batch."""
    for batch in batches:
        languages = batch.column("lang").dictionary_encode()
        for first, end, data, offsets in text_pieces(batch.column("text")):
            data = LOWER[data]
            gram = data.astype(np.uint64)
            for back in range(1, ORDER + 1):
                gram |= _before(data, offsets, back).astype(np.uint64) << np.uint64(8 * back)
            label = languages.indices[first:end].to_numpy().astype(np.uint64)
            gram |= np.repeat(label, np.diff(offsets)) << np.uint64(32)
            grams, counts = np.unique(gram, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [
                    languages.dictionary.take(pa.array(grams >> np.uint64(32))),
                    pa.array((grams & np.uint64(2**32 - 1)).astype(np.int64)),
                    pa.array(counts.astype(np.int64)),
                ],
                ["lang", "gram", "n"],
            )


def _sample(labelled: DataFrame, most: int) -> DataFrame:
    """At most about ``most`` texts of each language, chosen by a hash of the text."""
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return labelled
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, most / n))])
    return labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))


def train(labelled: DataFrame, most_texts: int = MOST_TEXTS) -> LanguageModel:
    """Learns from the columns ``text`` and ``lang``."""
    texts = labelled.select("text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    counted = _sample(texts, most_texts).mapInArrow(_count, "lang string, gram bigint, n bigint")
    table = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    if not table.num_rows:
        return LanguageModel([], np.zeros(256, np.int64), np.zeros(1, np.int32), np.zeros((0, 0), np.uint16))
    return flatten(
        np.array(table["lang"].to_pylist(), dtype=object), table["gram"].to_numpy(), table["n"].to_numpy()
    )


def flatten(label: np.ndarray, gram: np.ndarray, n: np.ndarray) -> LanguageModel:
    """The frozen tables for counts of four-byte sequences per language."""
    languages, label = np.unique(label.astype(str), return_inverse=True)
    grams = np.stack([(gram >> (8 * back)) & 255 for back in range(ORDER + 1)])
    codes = np.zeros(256, dtype=np.int64)
    seen = np.unique(grams)
    codes[seen] = np.arange(1, seen.size + 1)  # 0 stands for any byte never seen
    width = seen.size + 1
    grams = codes[grams]

    # Per order, the contexts (as numbers in base ``width``) and their probabilities.
    contexts, node, parent = np.zeros(width**ORDER, dtype=np.int32), 0, np.full((len(languages), 1, width), 1 / width)
    own, rows = np.zeros(1, dtype=np.int64), []
    room = max(TABLE_CELLS // max(len(languages) * width, 1), 1)
    for order in range(ORDER + 1):
        key = sum((grams[back] * width ** (back - 1) for back in range(1, order + 1)), np.zeros_like(gram))
        found, at = np.unique(key, return_inverse=True)
        kept = np.bincount(at, weights=n).argsort(kind="stable")[::-1][: max(room - node, 0)]
        kept.sort()
        place = np.full(found.size, -1)
        place[kept] = np.arange(kept.size)
        use = place[at] >= 0
        counts = np.zeros((len(languages), kept.size, width))
        np.add.at(counts, (label[use], place[at[use]], grams[0][use]), n[use])
        # The parent of a context lacks its farthest byte; contexts without one are left out above.
        shorter = found[kept] % width ** max(order - 1, 0)
        base = parent[:, np.minimum(np.searchsorted(own, shorter), own.size - 1)]
        different = (counts > 0).sum(axis=2, keepdims=True)
        total = counts.sum(axis=2, keepdims=True) + different
        parent = np.where(total > 0, (counts + different * base) / np.maximum(total, 1), base)
        own = found[kept]
        rows.append(parent)
        # Every longer context that ends in this one leads here until a longer one takes over.
        contexts.reshape(-1, width**order)[:, own] = node + np.arange(own.size)
        node += own.size
        if not own.size or node >= room:
            break
    lengths = -np.log2(np.concatenate(rows, axis=1)) * _UNITS
    lengths = np.minimum(lengths, 65535).astype(np.uint16).reshape(len(languages), -1)
    return LanguageModel(languages.tolist(), codes, contexts, lengths)


def code_lengths(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bits that each text takes under each language, as (language, text)."""
    width = round(model.contexts.size ** (1 / ORDER))
    symbols = model.codes[LOWER[data]]
    context = np.zeros(data.size, dtype=np.int64)
    for back in range(ORDER, 0, -1):
        context = context * width + model.codes[_before(LOWER[data], offsets, back)]
    at = model.contexts[context] * np.int64(width) + symbols
    return np.stack([sums(lengths[at], offsets) for lengths in model.lengths]) / _UNITS


def predict(text: str | Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score``, the language's probability given the text."""
    text = F.col(text) if isinstance(text, str) else text
    kind = "lang string, score double"
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown

    @F.arrow_udf(kind)
    def predicted(texts: pa.Array) -> pa.Array:
        best, score = [np.empty(0, np.int64)], [np.empty(0)]
        for _, _, data, offsets in text_pieces(texts):
            bits = code_lengths(model, data, offsets)
            best.append(bits.argmin(axis=0))
            score.append(1 / np.exp2(np.maximum(bits.min(axis=0) - bits, -1000)).sum(axis=0))
        names = pa.array(model.languages, pa.string()).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(score))], ["lang", "score"])

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predicted(text)).otherwise(unknown)
