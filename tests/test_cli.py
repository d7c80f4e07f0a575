"""The command-line jobs, run in-process against the session of the tests."""

import glob
import os

from pyspark.sql import functions as F

from marketstats.cli import main


def test_report_then_model(spark, data_root, scratch):
    prices = f"{data_root}/sf0.001/daily_prices.parquet"
    assert main(["report", "--prices", prices, "--out", f"{scratch}/report", "--k", "5"]) == 0
    for name in ("returns_csv", "profile", "daily_parquet", "daily_csv", "most_traded", "most_volatile"):
        assert os.path.isdir(f"{scratch}/report/{name}")
    assert main(["model", "--returns", f"{scratch}/report/returns_csv", "--out", f"{scratch}/model"]) == 0
    coefs = spark.read.parquet(f"{scratch}/model/coefficients").collect()
    assert {r.term for r in coefs} == {"intercept", "prev_open", "prev_close", "avg_close_price"}
    assert os.path.isdir(f"{scratch}/model/model")


def test_model_of_a_feed_with_more_columns(spark, data_root, scratch):
    feed = spark.read.parquet(f"{data_root}/sf0.001/daily_prices.parquet")
    feed.withColumn("lot", F.lit(100)).write.parquet(f"{scratch}/feed")
    for name, prices in (("plain", f"{data_root}/sf0.001/daily_prices.parquet"), ("more", f"{scratch}/feed")):
        assert main(["report", "--prices", prices, "--out", f"{scratch}/{name}"]) == 0
        assert main(["model", "--returns", f"{scratch}/{name}/returns_csv", "--out", f"{scratch}/{name}/model"]) == 0
    for table in ("coefficients", "profile"):
        plain, more = (spark.read.parquet(f"{scratch}/{x}/model/{table}").collect() for x in ("plain", "more"))
        assert sorted(map(str, plain)) == sorted(map(str, more))


def test_ingest_and_tape(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    assert main(["ingest", "--prices", f"{d}/daily_prices.parquet", "--out", f"{scratch}/feed"]) == 0
    assert spark.read.parquet(f"{scratch}/feed/curated").count() > 0
    assert main(["tape", "--trades", f"{d}/trades.parquet", "--out", f"{scratch}/clean"]) == 0
    assert glob.glob(f"{scratch}/clean/trade_date=*")
