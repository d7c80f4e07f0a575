"""The corpus jobs as named queries: functions of (spark, data_dir) over the documents table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstats.llm import (
    contamination,
    duplicates,
    language,
    language_model,
    licenses,
    loops,
    mixing,
    personal_data,
    quality,
    repeats,
    rules,
    token_files,
    whitening,
)
from marketstats.sources.tables import read_table
from marketstats.sources.workspace import run_folder

TOKENIZER = "byte_bpe_50k.json"
GOOD = 0.3  # documents scored lower are rejected


def remainder(divisor: int) -> Column:
    """A fixed hash of ``doc_id``, used to hold documents out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def held_out(divisor: int, fold: int) -> Column:
    return F.coalesce(remainder(divisor) == fold, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score by a classifier learned from four fifths of the labels."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(5, 0))
    trees = quality.train(quality.labelled_sample(documents, labels))
    scored = documents.select(
        "doc_id", held_out(5, 0).alias("held_out"), quality.score("text", trees).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, learned from three quarters of the documents."""
    documents = read_table(spark, data_dir, "documents")
    model = language.train(documents.where(~held_out(4, 2)))
    found = documents.select(
        "doc_id", held_out(4, 2).alias("held_out"), language.predict("text", model).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near-duplicates by shingles of four words, and whether it is kept."""
    return duplicates.near_duplicates(read_table(spark, data_dir, "documents"), shingle=4)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of what is left."""
    left = repeats.without_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability under a model learned from six sevenths of the documents."""
    documents = read_table(spark, data_dir, "documents")
    scored = language_model.score(documents, ~held_out(7, 2))
    return scored.select("doc_id", held_out(7, 2).alias("held_out"), *scored.columns[1:])


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its licence and similarity to the template."""
    return licenses.notices(read_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measurements, failed rules and verdict under the current policy."""
    judged = rules.ledger(read_table(spark, data_dir, "documents"))
    return judged.select(
        "doc_id",
        *rules.MEASURES[:5],
        (~rules.passes("base")).alias("base_failed"),
        rules.passes("2024-1").alias("kept"),
        "failures",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, by the sources' weights."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item found in a document, with the share of its shingles that stand there."""
    found = contamination.with_matches(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        read_table(spark, data_dir, "benchmark"),
        "match",
    )
    rows = found.select("doc_id", F.explode("match").alias("match")).select("doc_id", "match.*")
    return rows.withColumn("containment", F.col("shared") / F.col("item_shingles"))


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer settings in ``folder``, by default the one named by TOKENIZER_DIR."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / TOKENIZER).read_text(encoding="utf-8")


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files and read back: place, length and checksum of each."""
    folder = run_folder(spark, "tokens")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, read_tokenizer())
    read = token_files.read_token_files(spark, folder)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts and a digest of the plain matches, and the places of all."""
    documents = read_table(spark, data_dir, "documents")
    found = documents.select("doc_id", personal_data.find("text").alias("spans"))
    plain = F.filter("spans", lambda x: x["plain"])
    kinds = F.transform(plain, lambda x: x["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}")
        for kind in ("email", "ip", "card", "phone")
    ]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )


def text_runs(documents: DataFrame) -> DataFrame:
    """Per document: its periodic runs of words, the longest one, and the text with one period left of each."""
    found = documents.select("doc_id", loops.collapse("text").alias("found")).select("doc_id", "found.*")
    # The longest run; of several, the one that starts first and then the one with the smallest period.
    order = F.transform("runs", lambda x: F.struct(x["length"], -x["start"], -x["period"], x.alias("run")))
    lines = F.transform("runs", lambda x: F.concat_ws(",", x["start"], x["length"], x["period"]))
    return (
        found.withColumn("longest", F.array_max(order)["run"])
        .withColumn("listed", F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""))
        .select(
            "doc_id",
            F.size("runs").cast("bigint").alias("n_runs"),
            "longest.*",
            F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            F.sha2("listed", 256).alias("runs_sha256"),
            F.sha2("text", 256).alias("collapsed_sha256"),
        )
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight leading components, each scaled to variance one.

    ``deviation`` is null where it is beyond a bigint, which takes billions of vectors.
    """
    found = whitening.whiten(read_table(spark, data_dir, "embeddings"), components=8)
    return found.withColumn("deviation", F.col("deviation").try_cast("bigint"))
