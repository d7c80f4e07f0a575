"""Quality classifier: gradient-boosted trees over document statistics.

MLlib grows the trees from histograms of the binned statistics. The finished trees are flattened
into arrays, and documents are scored where their text is read: numpy walks all documents of a
batch down all trees at once.

The trees are fitted on at most about ``MOST_ROWS`` labelled documents, chosen by a hash of their
id. Only the text enters the statistics; a null text counts as empty. Labels that are null, or
whose document is missing, teach nothing. If the labels hold only one class, or none, every
document gets the share of good labels as its score (0.5 without labels).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstats.llm.rules import measurements
from marketstats.llm.tables import stored
from marketstats.llm.text import Words, batch_words, distinct_counts, sums
from marketstats.sources.workspace import run_folder

MOST_ROWS = 20_000
TREES = 20
DEPTH = 5
STATISTICS = (
    "words",
    "characters per word",
    "words per line",
    "share of symbols",
    "share of capitals",
    "share of digits",
    "share of punctuation",
    "share of letters beyond ASCII",
    "share of repeated lines",
    "share of repeated windows",
    "different words",
)

_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[list(b"!?.,;:-\"'()")] = True


class FlatTrees(NamedTuple):
    """All trees in common arrays; a leaf is its own child. ``roots`` are the trees' first nodes."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int


def statistics(words: Words) -> np.ndarray:
    """The ``STATISTICS`` of each document, one row each."""
    found, data, offsets = measurements(words), words.data, words.text_offsets
    n_words, chars = np.maximum(found["n_words"], 1), np.maximum(found["word_chars"], 1)
    return np.stack(
        [
            found["n_words"],
            found["word_chars"] / n_words,
            n_words / np.maximum(found["n_lines"], 1),
            found["n_symbols"] / chars,
            found["n_capitals"] / chars,
            sums(_DIGIT[data], offsets) / chars,
            sums(_PUNCTUATION[data], offsets) / chars,
            sums(data >= 0xC0, offsets) / chars,
            found["n_dup_lines"] / np.maximum(found["n_lines"], 1),
            found["n_repeat_words"] / n_words,
            distinct_counts(words.hashes, words.offsets) / n_words,
        ],
        axis=1,
    ).astype(np.float64)


def text_statistics(text: str | Column) -> Column:
    """The ``STATISTICS`` of a text column as an array."""

    @F.arrow_udf("array<double>")
    def computed(texts: pa.Array) -> pa.Array:
        empty = np.empty((0, len(STATISTICS)))
        rows = np.concatenate([empty, *(statistics(words) for _, _, words in batch_words(texts))])
        offsets = pa.array(np.arange(len(rows) + 1) * len(STATISTICS), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))

    return computed(text)


def flatten(model: GBTClassificationModel, folder: str) -> FlatTrees:
    """The trees of a fitted model, read from its saved form in a new ``folder``."""
    model.save(folder)
    nodes = (
        SparkSession.active()
        .read.parquet(f"{folder}/data")
        .select("treeID", "nodeData.*")
        .orderBy("treeID", "id")
        .collect()
    )
    sizes = np.bincount([n.treeID for n in nodes])
    roots = np.cumsum(sizes) - sizes
    inner = np.array([n.leftChild >= 0 for n in nodes])
    own = np.arange(len(nodes))
    shift = roots[[n.treeID for n in nodes]]
    return FlatTrees(
        roots,
        np.where(inner, [n.split.featureIndex for n in nodes], 0),
        np.array([n.split.leftCategoriesOrThreshold[0] if n.leftChild >= 0 else 0.0 for n in nodes]),
        np.where(inner, shift + [n.leftChild for n in nodes], own),
        np.where(inner, shift + [n.rightChild for n in nodes], own),
        np.array([n.prediction * model.treeWeights[n.treeID] for n in nodes]),
        model.getMaxDepth(),
    )


def margins(trees: FlatTrees, rows: np.ndarray) -> np.ndarray:
    """Weighted sum of the trees' predictions for each row of statistics."""
    node = np.repeat(trees.roots[:, None], len(rows), axis=1)
    row = np.arange(len(rows))
    for _ in range(trees.depth):
        left = rows[row, trees.feature[node]] <= trees.threshold[node]
        node = np.where(left, trees.left[node], trees.right[node])
    return trees.value[node].sum(axis=0)


def train(labelled: DataFrame) -> FlatTrees | float:
    """Fits the trees on the columns ``text`` and ``quality`` (1 good, 0 bad).

    Returns the share of good labels instead when there are not two classes to tell apart.
    """
    rows = stored(
        labelled.where("quality IS NOT NULL").select(
            text_statistics("text").alias("statistics"), F.col("quality").cast("double").alias("label")
        ),
        "quality-statistics",
    )
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return float(next(iter(counts), 0.5))
    fitted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=64, seed=1).fit(
        rows.select(array_to_vector("statistics").alias("features"), "label")
    )
    return flatten(fitted, f"{run_folder(labelled.sparkSession, 'quality-trees')}/model")


def labelled_sample(documents: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """``text`` and ``quality`` of at most about ``most_rows`` labelled documents.

    The chosen labels are few enough to send to every task, so the documents are not shuffled.
    """
    labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
    share = most_rows / max(labels.count(), most_rows)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")


def score(text: str | Column, trees: FlatTrees | float) -> Column:
    """The probability that a text is good, from 0 to 1."""
    if isinstance(trees, float):
        return F.lit(trees)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        found = [margins(trees, statistics(words)) for _, _, words in batch_words(texts)]
        return pa.array(1 / (1 + np.exp(-2 * np.concatenate([np.empty(0), *found]))))

    return scored(text)
