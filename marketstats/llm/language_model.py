"""Language-model scores: a hashed maximum-entropy model with class-factored softmax.

A text is its words, letters A to Z in lower case, and one end mark. Two models predict each of these
tokens from those before it, and a softmax weighs them:

* The class model knows every word. Each word belongs to one of ``CLASSES`` classes by its last two
  bytes; the end mark is a class of its own. The class follows from a softmax over hashed features of the
  two classes before it: the nearer one, the farther one alone (a skip feature), both together, and a
  constant. Within the class, a word seen ``c`` times has probability (c + 1) / (n + v + 1), for ``n``
  words and ``v`` different ones seen in the class; one more place is left for all unseen words.
* The word features are hashes of the token with the word before it, with the word two before it
  (a skip feature) and with both. Each predicts the tokens that followed its words in training, as often as
  they did. Its weight depends on how often these words were seen, and is zero if never.

All weights are learned by updates that move each by the log ratio of counted to expected, its gradient's
direction in a size that keeps the likelihood from falling. For the classes, Spark's tasks sum both
numbers over the whole corpus in each of ``UPDATES`` rounds. The few weights of word features are averages of
those that all chunks of the corpus find for themselves. There, each training text is predicted from the counts
of all others in the corpus, as a new text will be. A word feature seen more often than any there gets the
weight of the most frequent ones.

Words and word features have no bound, so their counts stay distributed. Texts are dealt into chunks of
bounded size; each sends the distinct ones it has, with its training counts, to where equal ones meet,
and gets the counts of the whole corpus back. Only the weights, of fixed size, go to all tasks. Words have
hashes that hardly ever collide. Those of word features have ``FEATURE_BITS`` bits more than it takes to number
the bytes of the corpus, so that less than about one in a hundred shares its count with another.

A null text is an empty text: only its end mark is scored. Without training texts every word has
probability one within its class. Repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstats.llm.chunks import TOTALS, Route, answers, consult, deal, questions, route
from marketstats.llm.tables import shuffles_removed, stored
from marketstats.llm.text import Words, batch_words, mix

CLASSES = 64
END = CLASSES - 1  # the class of end marks, also taken to stand before each text
FEATURES = 1 << 13
UPDATES = 10
MOST_TOKENS = 1 << 21  # tokens a task counts before it passes the counts on
WEIGHING_UPDATES = 20
BLOCK = 1 << 14  # tokens for which a task works out probabilities at once
FEATURE_BITS = 5
KIND_BITS = 3  # of a hash, to tell what is counted

_LOW = np.uint64(CLASSES - 1)
_END_KEY = np.uint64(0x5DEECE66D1234000) | np.uint64(END)
_NEAR, _FAR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)  # tell a word's places apart
_SIZES = 64  # word features are weighed by the number of binary digits of their words' count
_COUNTS = "context boolean, key bigint, n bigint"
_QUESTION = "asker bigint, part bigint, hashes binary, detail binary"
_WEIGHTS = "feature int, size int, weight double, tokens double"
_SCORES = (
    "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
)


class ClassModel(NamedTuple):
    """Weights per hashed feature and class, and how many words and different words each class has."""

    weights: np.ndarray
    tokens: np.ndarray
    words: np.ndarray


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A key per token, which ends in the token's class, and the number of tokens per text."""
    last = words.data[words.ends - 1].astype(np.uint64)
    before = np.where(words.ends - words.starts > 1, words.data[words.ends - 2], 0).astype(np.uint64)
    own = mix(last << np.uint64(8) | before) % np.uint64(END)
    keys = words.hashes & ~_LOW | own
    return np.insert(keys, words.offsets[1:], _END_KEY), words.counts + 1


def tokens_before(keys: np.ndarray, sizes: np.ndarray, end: int = _END_KEY) -> tuple[np.ndarray, np.ndarray]:
    """The tokens two before and one before each; an end mark where the text has none."""
    far, near = np.full((2, keys.size), end, dtype=keys.dtype)
    near[1:], far[2:] = keys[:-1], keys[:-2]
    far[np.cumsum(sizes)[:-1]] = end
    return far, near


def contexts(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per token, the classes two and one before it and its own, as one number."""
    own = (keys & _LOW).astype(np.int32)
    far, near = tokens_before(own, sizes, END)
    return (far * CLASSES + near) * CLASSES + own


def _rows(context: bool, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(np.full(keys.size, context)), pa.array(keys.astype(np.int64)), pa.array(counts.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, ["context", "key", "n"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, and of contexts (three classes in a row)."""
    seen, held, size = np.zeros(CLASSES**3, dtype=np.int64), [], 0
    for batch in batches:
        for _, _, words in batch_words(batch.column("text"), lower=True):
            keys, counts = tokens(words)
            seen += np.bincount(contexts(keys, counts), minlength=seen.size)
            held.append(keys)
            size += keys.size
            if size > MOST_TOKENS:
                yield _rows(False, *np.unique(np.concatenate(held), return_counts=True))
                held, size = [], 0
    if held:
        yield _rows(False, *np.unique(np.concatenate(held), return_counts=True))
    some = np.flatnonzero(seen)
    yield _rows(True, some, seen[some])


def _features(far: np.ndarray, near: np.ndarray) -> np.ndarray:
    """The hashed features that are on in each context, one row each."""
    far, near = far.astype(np.uint64), near.astype(np.uint64)
    named = [np.zeros_like(far), near, far, far * np.uint64(CLASSES) + near]
    return np.stack([mix(x * np.uint64(4) + np.uint64(i)) % np.uint64(FEATURES) for i, x in enumerate(named)], axis=1)


def class_probabilities(weights: np.ndarray, far: np.ndarray, near: np.ndarray) -> np.ndarray:
    """The softmax over classes in each context."""
    logits = weights[_features(far, near)].sum(axis=1)
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _feature_sums(seen: DataFrame, weights: np.ndarray | None) -> np.ndarray:
    """Per feature and class, the counted tokens, or the expected ones under some weights."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, CLASSES))
        for batch in batches:
            key, n = (batch.column(c).to_numpy() for c in ("key", "n"))
            pairs, pair = np.unique(key // CLASSES, return_inverse=True)
            rows = np.zeros((pairs.size, CLASSES))
            np.add.at(rows, (pair, key % CLASSES), n)
            far, near = pairs // CLASSES, pairs % CLASSES
            if weights is not None and pairs.size:
                rows = class_probabilities(weights, far, near) * rows.sum(axis=1, keepdims=True)
            for feature in _features(far, near).T:
                np.add.at(total, feature, rows)
        rows = np.flatnonzero(total.any(axis=1))
        sums = pa.FixedSizeListArray.from_arrays(pa.array(total[rows].ravel()), CLASSES).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(rows), sums], ["feature", "sums"])

    out = np.zeros((FEATURES, CLASSES))
    table = seen.mapInArrow(summed, "feature bigint, sums array<double>").toArrow()
    if table.num_rows:
        sums = table["sums"].combine_chunks().flatten().to_numpy().reshape(-1, CLASSES)
        np.add.at(out, table["feature"].to_numpy(), sums)
    return out


def train_classes(documents: DataFrame) -> ClassModel:
    """Learns from the column ``text`` of all documents."""
    counted = documents.select("text").mapInArrow(_count, _COUNTS).groupBy("context", "key").agg(F.sum("n").alias("n"))
    # One row per context or class: at most CLASSES ** 3 + CLASSES, read once in each update.
    key = F.when(F.col("context"), F.col("key")).otherwise(F.col("key").bitwiseAND(CLASSES - 1))
    counted = counted.groupBy("context", key.alias("key")).agg(F.sum("n").alias("n"), F.count("*").alias("words"))
    counted = stored(counted.repartition(4), "language-model-classes")
    class_tokens, class_words = np.zeros((2, CLASSES), dtype=np.int64)
    for row in counted.where("NOT context").collect():
        class_tokens[row.key], class_words[row.key] = row.n, row.words
    seen = counted.where("context").select("key", "n")
    weights, target = np.zeros((FEATURES, CLASSES)), _feature_sums(seen, None)
    for _ in range(UPDATES if class_tokens.any() else 0):
        weights += np.log((target + 0.5) / (_feature_sums(seen, weights) + 0.5)) / 4
    return ClassModel(weights.astype(np.float32), class_tokens, class_words)


def _ordered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in ascending order and where each stood; with an index of them, they must fit 64 bits."""
    index = np.uint64(max(values.size - 1, 1).bit_length())
    # Number and index in one: plain sorting is several times faster than sorting indices.
    both = np.sort(values << index | np.arange(values.size, dtype=np.uint64))
    return both >> index, (both & ((np.uint64(1) << index) - np.uint64(1))).astype(np.int64)


def _numbered(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of some numbers of ``bits`` bits in ascending order, and each one's place among them."""
    if bits + max(values.size - 1, 1).bit_length() > 64:
        coded = pa.array(values).dictionary_encode()
        distinct = coded.dictionary.to_numpy()
        order, which = np.argsort(distinct), np.empty(distinct.size, dtype=np.int32)
        which[order] = np.arange(order.size, dtype=np.int32)
        return distinct[order], which[coded.indices.to_numpy()]
    ordered, order = _ordered(values)
    first = np.append(True, ordered[1:] != ordered[:-1])
    which = np.empty(values.size, dtype=np.int32)
    which[order] = np.cumsum(first, dtype=np.int32) - 1
    return ordered[first], which


def _merged(found: list[np.ndarray], bits: list[int], way: Route) -> tuple[np.ndarray, list[np.ndarray]]:
    """Hashes of several kinds in the space of ``way``, ascending, and where those of each kind lie among them.

    Each of the way's ranges holds one kind after the other, so that they needn't be sorted again and kinds
    of few bits have small gaps. A kind's own hashes ascend and have ``bits`` bits.
    """
    top = way.split * way.steps
    ranges = [(x >> np.uint64(b - top)).astype(np.int64) for x, b in zip(found, bits, strict=True)]
    sizes = np.stack([np.bincount(r, minlength=1 << top) for r in ranges], axis=1)
    starts = (np.cumsum(sizes) - sizes.ravel()).reshape(sizes.shape)
    own_starts = np.cumsum(sizes, axis=0) - sizes
    merged, places = np.empty(sizes.sum(), dtype=np.uint64), []
    for kind, (hashes, b) in enumerate(zip(found, bits, strict=True)):
        place = np.repeat((starts - own_starts)[:, kind], sizes[:, kind]) + np.arange(hashes.size)
        start = ranges[kind].astype(np.uint64) << np.uint64(KIND_BITS) | np.uint64(kind)
        rest = hashes & ((np.uint64(1) << np.uint64(b - top)) - np.uint64(1))
        merged[place] = start << np.uint64(way.bits - top - KIND_BITS) | rest
        places.append(place.astype(np.int32))
    return merged, places


class Chunk:
    """The tokens of a chunk's documents, and the ascending hashes of all that is counted for them.

    ``which`` has a row for each kind of count: the token itself, the word two before it as such, then the
    token with the word before it, with the word two before it, and with both.
    """

    def __init__(self, documents: pa.Table, way: Route, bits: int = 64) -> None:
        rows = [tokens(w) for c in documents["text"].chunks for _, _, w in batch_words(c, lower=True)]
        self.keys, self.sizes = (np.concatenate(x) for x in zip(*rows, strict=True))
        del rows
        far, near = tokens_before(self.keys, self.sizes)
        most = way.bits - KIND_BITS
        found, own = [], [most, *[min(bits, most)] * 4]
        self.which = np.empty((5, self.keys.size), dtype=np.int32)
        for kind in range(5):
            if kind == 0:
                hashes = self.keys
            elif kind == 1:
                hashes = mix(far + np.uint64(1))
            else:
                hashes = self.keys + np.uint64(kind)
                if kind != 3:
                    hashes += near * _NEAR
                if kind != 2:
                    hashes += far * _FAR
                hashes = mix(hashes)
            distinct, self.which[kind] = _numbered(hashes >> np.uint64(64 - own[kind]), own[kind])
            found.append(distinct)
        del far, near, distinct, hashes
        self.distinct, places = _merged(found, own, way)
        for which, place in zip(self.which, places, strict=True):
            which[:] = place[which]

    def leave_out_own_text(self, counts: np.ndarray) -> None:
        """Takes from each count what the token's own text adds to it; none falls below zero."""
        texts = np.repeat(np.arange(self.sizes.size, dtype=np.int32), self.sizes)
        for row, which in zip(counts, self.which, strict=True):
            some = np.flatnonzero(row > 1)  # whatever was counted once leaves nothing
            hashes, order = _ordered(which[some].astype(np.uint64))
            order = some[order]
            text = texts[order]
            first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[: some.size])
            same = np.diff(np.append(first, some.size))
            left = np.maximum(row[order] - np.repeat(same, same), 0)
            row[:] = 0
            row[order] = left

    def class_model(self, model: ClassModel, counts: np.ndarray) -> np.ndarray:
        """The probability of each token, seen ``counts`` times, under the class model."""
        pairs = np.arange(CLASSES**2)
        classes = class_probabilities(model.weights, pairs // CLASSES, pairs % CLASSES)
        classes /= model.tokens + model.words + 1.0
        return (counts + 1.0) * classes.ravel()[contexts(self.keys, self.sizes)]

    def word_features(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per word feature and token: the digits of how often its words were seen, and the token's share of that."""
        token, far, *followed = counts
        near = np.roll(token, 1)  # before a text stands an end mark, as at the end of the last one
        both = np.roll(followed[0], 1)
        starts = np.cumsum(self.sizes) - self.sizes
        both[starts] = near[starts]
        sizes, shares = np.empty((3, token.size), dtype=np.int8), np.empty((3, token.size))
        for i, seen in enumerate((near, far, both)):
            sizes[i] = np.frexp(seen)[1]
            np.divide(followed[i], np.maximum(seen, 1), out=shares[i])
        return sizes, shares

    def probabilities(self, model: ClassModel, weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The probability of each token after those before it."""
        sizes, shares = self.word_features(counts)
        out = self.class_model(model, counts[0])
        for block in _blocks(out.size):
            odds = _odds(weights, sizes[:, block])
            out[block] = (out[block] + (odds * shares[:, block]).sum(axis=0)) / (1 + odds.sum(axis=0))
        return out


def _blocks(size: int) -> list[slice]:
    return [slice(i, i + BLOCK) for i in range(0, size, BLOCK)]


def _odds(weights: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How much each word feature counts beside the class model, which counts one."""
    odds = np.exp(weights)
    odds[:, 0] = 0  # words never seen
    return np.stack([of[size] for of, size in zip(odds, sizes, strict=True)])


def _ask(way: Route, bits: int):
    def ask(documents: pa.Table) -> pa.Table:
        chunk = Chunk(documents, way, bits)
        taught = np.repeat(documents["taught"].to_numpy(), chunk.sizes)
        counts = np.zeros(chunk.distinct.size, dtype=np.int64)
        for which in chunk.which:
            counts += np.bincount(which[taught], minlength=counts.size)
        distinct = chunk.distinct
        del chunk, which
        return questions(way, TOTALS, 1, documents["chunk"][0].as_py(), distinct, counts)

    return ask


def _weigh(way: Route, bits: int, model: ClassModel):
    """Weights of word features that suit the training texts of one chunk, each predicted from all others."""

    def weigh(documents: pa.Table, found: pa.Table) -> pa.Table:
        weights, expected = np.zeros((2, 3, _SIZES))
        if documents.num_rows:
            chunk = Chunk(documents, way, bits)
            counts = answers(way, 1, chunk.distinct, found, TOTALS.reply)[chunk.which]
            chunk.leave_out_own_text(counts)
            # Texts that don't teach are not in the counts, and not predicted here.
            taught = np.repeat(documents["taught"].to_numpy(), chunk.sizes)
            sizes, shares = (x[:, taught] for x in chunk.word_features(counts))
            by_class = chunk.class_model(model, counts[0])[taught]
            del chunk, counts
            # What is expected depends on the three sizes alone, so equal ones are worked out once. Tokens are
            # put in their order, which leaves one sum for each.
            places = np.ravel_multi_index(tuple(sizes), (_SIZES,) * 3)
            tokens_of = np.bincount(places, minlength=_SIZES**3)
            some = np.flatnonzero(tokens_of)
            tokens_of, kinds = tokens_of[some], np.stack(np.unravel_index(some, (_SIZES,) * 3))
            # A token that none of its features has seen adds nothing to what is counted.
            seen = np.flatnonzero(shares.any(axis=0))
            ordered, order = _ordered(places[seen].astype(np.uint64))
            seen = seen[order]
            shares, by_class = shares[:, seen], by_class[seen]
            first = np.append(True, ordered[1:] != ordered[:-1])[: ordered.size]
            first[::BLOCK] = True
            first = np.append(np.flatnonzero(first), ordered.size)
            repeats, kind = np.diff(first), np.searchsorted(some, ordered[first[:-1]])
            edges = np.searchsorted(first, [*range(0, ordered.size, BLOCK), ordered.size])
            del places, seen, ordered, order, sizes
            after = np.empty((3, kind.size))
            for _ in range(WEIGHING_UPDATES):
                expected, counted = np.zeros((2, 3, _SIZES))
                odds = _odds(weights, kinds)
                before = odds / (1 + odds.sum(axis=0)) * tokens_of
                for start, end in zip(edges[:-1], edges[1:], strict=True):
                    block = slice(first[start], first[end])
                    parts = np.repeat(odds[:, kind[start:end]], repeats[start:end], axis=1)
                    parts *= shares[:, block]
                    parts /= by_class[block] + parts.sum(axis=0)
                    after[:, start:end] = np.add.reduceat(parts, first[start:end] - first[start], axis=1)
                for i in range(3):
                    expected[i] = np.bincount(kinds[i], weights=before[i], minlength=_SIZES)
                    counted[i] = np.bincount(kinds[i, kind], weights=after[i], minlength=_SIZES)
                weights += np.log((counted + 0.5) / (expected + 0.5)) / 2
        feature, size = np.nonzero(expected)
        columns = [pa.array(feature, pa.int32()), pa.array(size, pa.int32()), weights[feature, size], expected[feature, size]]
        return pa.table(columns, names=["feature", "size", "weight", "tokens"])

    return weigh


def _score(way: Route, bits: int, model: ClassModel, weights: np.ndarray):
    all_tokens, all_words = int(model.tokens.sum()), int(model.words.sum())

    def score(documents: pa.Table, found: pa.Table) -> pa.Table:
        chunk = Chunk(documents, way, bits)
        counts = answers(way, 1, chunk.distinct, found, TOTALS.reply)[chunk.which]
        own = chunk.probabilities(model, weights, counts)
        bounds = np.cumsum(chunk.sizes) - chunk.sizes
        base = np.add.reduceat(np.log10(counts[0] + 1.0), bounds) - chunk.sizes * np.log10(all_tokens + all_words + 1.0)
        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "n_tokens": pa.array(chunk.sizes),
                "n_known": pa.array(np.add.reduceat((counts[0] > 0).astype(np.int64), bounds)),
                "train_tokens": pa.array(np.full(bounds.size, all_tokens)),
                "base_score": pa.array(base),
                "score": pa.array(np.add.reduceat(np.log10(own), bounds)),
            }
        )

    return score


def score(documents: DataFrame, taught: Column) -> DataFrame:
    """Per document: its tokens, those known from training, and log10 probabilities.

    The model learns from the documents for which ``taught`` is true. ``base_score`` is the text's under word
    counts alone, ``score`` the model's.
    """
    documents = documents.select("doc_id", "text", F.coalesce(taught, F.lit(False)).alias("taught"))
    with shuffles_removed(documents.sparkSession):
        model = train_classes(documents.where("taught"))
        dealt, chunks, size = deal(documents, "taught")
        bits = size.bit_length() + FEATURE_BITS
        # A text has several questions for each token, so their ranges are cut finer than the chunks.
        way = route(2 * chunks, min(size.bit_length() + 28, 64))
        texts = dealt.groupBy("chunk")
        # Read twice: to weigh the word features, and to score.
        found = stored(consult(texts.applyInArrow(_ask(way, bits), _QUESTION), way, TOTALS), "language-model-counts")
        counted = texts.cogroup(found.groupBy("asker"))
        own = counted.applyInArrow(_weigh(way, bits, model), _WEIGHTS)
        mean = F.sum(F.col("weight") * F.col("tokens")) / F.sum("tokens")
        means = own.groupBy("feature", "size").agg(mean.alias("w")).collect()
    weights, seen = np.zeros((3, _SIZES)), np.zeros((3, _SIZES), dtype=bool)
    for row in means:
        weights[row.feature, row["size"]], seen[row.feature, row["size"]] = row.w, True
    nearest = np.maximum.accumulate(np.where(seen, np.arange(_SIZES), 0), axis=1)
    weights = np.take_along_axis(weights, nearest, axis=1)
    return counted.applyInArrow(_score(way, bits, model, weights), _SCORES)
