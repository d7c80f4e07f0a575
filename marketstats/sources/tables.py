"""Readers. Parquet is the default; CSV always gets an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from marketstats.sources.schemas import PRICE_SCHEMA, TRADE_SCHEMA

# CSV options used for every CSV this package writes or reads: a header row, ISO dates and
# microsecond UTC timestamps, empty fields for nulls and white space kept as it is.
CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "mode": "FAILFAST",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_required(spark: SparkSession, path: str, required: StructType) -> DataFrame:
    """A Parquet table that must hold the ``required`` columns; others are kept as they are.

    A required column that is missing or has another type is an error.
    """
    table = spark.read.parquet(path)
    found = {f.name: f.dataType for f in table.schema.fields}
    wrong = [
        f"{f.name} ({found[f.name].simpleString() if f.name in found else 'missing'}, not {f.dataType.simpleString()})"
        for f in required.fields
        if found.get(f.name) != f.dataType
    ]
    if wrong:
        raise ValueError(f"{path} lacks required columns: {', '.join(wrong)}")
    return table


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end-of-day feed as delivered, with any columns it has beyond the feed's own."""
    return read_required(spark, table_path(data_dir, "daily_prices"), PRICE_SCHEMA)


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trade tape, with any columns it has beyond the tape's own."""
    return read_required(spark, table_path(data_dir, "trades"), TRADE_SCHEMA)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, multi_line: bool = False
) -> DataFrame:
    """A header CSV file or folder read with ``schema``: no inference pass over the data.

    Without a schema the types are inferred, which reads the data an extra time; give one
    for anything large. Files are split across tasks. Set ``multi_line`` only for text
    fields holding line breaks; it reads each file in one task.
    """
    # Written nulls are empty and empty strings are quoted. Reading with another null marker,
    # one that no text holds, is what keeps the two apart.
    reader = spark.read.options(**CSV_OPTIONS).option("nullValue", "\u0001")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    if multi_line:
        reader = reader.option("multiLine", "true")
    return reader.csv(path)


def read_csv_by_name(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """As ``read_csv``, but fields are matched by the header's names, in whatever order they stand.

    Columns that ``schema`` doesn't have are read as texts. One that it has and the header lacks
    is an error. All files must have the first one's header.
    """
    header = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower()).csv(path).columns
    lacking = [f.name for f in schema.fields if f.name not in header]
    if lacking:
        raise ValueError(f"{path} lacks required columns: {', '.join(lacking)}")
    known = {f.name: f for f in schema.fields}
    fields = [known.get(name, StructField(name, StringType())) for name in header]
    return read_csv(spark, path, StructType(fields), multi_line)
