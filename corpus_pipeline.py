"""From a table of documents to binary token files for training, in five stages.

Each stage is a function of (spark, documents, data_dir). It works on all documents that the one
before it kept, and its result is written as Parquet before the next one starts, so a stage that
fails can be run again from there. ``data_dir`` holds the tables ``documents``, ``labels`` and
``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstats.llm import contamination, duplicates, mixing, quality, token_files
from marketstats.llm.queries import GOOD, held_out, read_tokenizer
from marketstats.llm.tables import stored
from marketstats.sources.tables import read_table
from marketstats.sources.workspace import run_folder

LEAST_ITEM_WORDS = 8


def drop_poor_quality(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on ``labels``, does not reject."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(5, 0))
    trees = quality.train(quality.labelled_sample(documents, labels))
    return documents.where(quality.score("text", trees) >= GOOD)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return duplicates.without_duplicates(documents)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no item of ``benchmark`` of at least ``LEAST_ITEM_WORDS`` words.

    Shorter items occur by chance: a one-word answer would drop most of the corpus.
    """
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    items = read_table(spark, data_dir, "benchmark").where(F.size(words) >= LEAST_ITEM_WORDS)
    found = contamination.with_matches(documents, items, "benchmark_matches")
    return found.where(F.size("benchmark_matches") == 0).select(*documents.columns)


def mix_sources(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the numbers that bring each source to its target; some stand several times."""
    return mixing.mixed_documents(documents)


def write_tokens(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """All documents as token files; returns each one's place, length and checksum, read from them."""
    folder = run_folder(spark, "training-tokens")
    token_files.write_token_files(documents, folder, read_tokenizer())
    read = token_files.read_token_files(spark, folder)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("quality", drop_poor_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns what the last one returns."""
    documents = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, data_dir), f"corpus-{name.replace(' ', '-')}")
    return documents
