"""All stages of the corpus pipeline, and every corpus query, on small and on empty tables."""

import inspect

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketstats.llm import language, queries, token_files

TABLES = ("documents", "labels", "benchmark", "embeddings")
QUERIES = [
    f
    for name, f in vars(queries).items()
    if inspect.isfunction(f) and f.__module__ == queries.__name__ and list(inspect.signature(f).parameters) == ["spark", "data_dir"]
]


@pytest.fixture(scope="module")
def tables(spark, data_root, tmp_path_factory):
    """Folders of empty tables and of small ones in which every row stands twice."""
    out = {}
    for kind in ("empty", "twice"):
        out[kind] = str(tmp_path_factory.mktemp(kind))
        for name in TABLES:
            table = spark.read.parquet(f"{data_root}/odd/{name}.parquet").limit(0 if kind == "empty" else 120)
            table.unionByName(table).write.parquet(f"{out[kind]}/{name}.parquet")
    return out


@pytest.mark.parametrize("kind", ["empty", "twice"])
@pytest.mark.parametrize("query", QUERIES, ids=lambda f: f.__name__)
def test_queries(spark, tables, query, kind):
    found = query(spark, tables[kind])
    if kind == "empty":
        assert found.count() == 0
    elif "component" not in found.columns and query not in (queries.benchmark_leaks, queries.license_notices):
        assert found.count() == spark.read.parquet(f"{tables[kind]}/documents.parquet").count()


def test_all_stages(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns = documents.columns
    for name, stage in corpus_pipeline.STAGES:
        before = documents.count()
        documents = corpus_pipeline.stored(stage(spark, documents, data_dir), "pipeline-test")
        assert 0 < documents.count() and (name in ("source mix", "tokens") or documents.count() <= before)
        assert name == "tokens" or documents.columns == columns
    ends = documents.agg(F.max(F.col("start") + F.col("n_tokens")), F.sum("n_tokens")).first()
    assert ends[0] == ends[1]


def test_stages_of_empty_tables(spark, tables):
    assert corpus_pipeline.run(spark, tables["empty"]).count() == 0


def test_without_labelled_text_no_language_is_known(spark):
    texts = spark.createDataFrame([("some words", None), (None, "en")], "text string, lang string")
    found = texts.select(language.predict("text", language.train(texts)).alias("p")).collect()
    assert [tuple(r.p) for r in found] == [("und", 0.0)] * 2


def test_large_vocabularies_take_four_bytes_an_id():
    settings = queries.read_tokenizer()
    assert token_files.bytes_per_id(settings) == 2
    assert token_files.bytes_per_id(settings, end_id=70_000) == 4
