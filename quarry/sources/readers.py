"""Readers and writers: named Parquet tables, headed CSV, raw text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from quarry.sources.schemas import DECLARED, LINES


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` lives inside a folder of tables (one Parquet file or folder each)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read table ``name`` from ``tables_dir``, with its declared schema when one is known.

    Where there is no Parquet table of that name, the raw file is read: ``<name>.txt`` for tables
    of lines, else the headed ``<name>.csv``.
    """
    schema = schema or DECLARED.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(table_path(tables_dir, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    raw = f"{tables_dir.rstrip('/')}/{name}"
    if schema == LINES:
        return text_scan(spark, f"{raw}.txt")
    if schema is None:
        return csv_scan_inferred(spark, f"{raw}.csv")[1]
    return typed_columns(csv_scan_strings(spark, f"{raw}.csv"), schema)


def typed_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema``, found by name and cast; text that does not fit its type becomes null."""
    return df.select(*[df[f.name].try_cast(f.dataType).alias(f.name) for f in schema.fields])


def csv_scan_strings(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV with every column read as a string."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def csv_scan_inferred(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> tuple[list[str], DataFrame]:
    """A headed CSV with typed columns, and its column names.

    With ``schema`` the inference pass over the file is skipped; without it Spark samples the
    file once to infer types.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    return list(df.columns), df


def text_scan(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """One row per line of a text file or folder, in a column named ``column``."""
    return spark.read.text(path).withColumnRenamed("value", column)


def csv_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV folder, replacing earlier output."""
    df.write.mode("overwrite").option("header", True).csv(path)


def parquet_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet folder, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)


def ingest_numeric_rows(df: DataFrame, key: str | None = None) -> DataFrame:
    """Keep the first (or ``key``) column as text and cast every other column to double.

    Text that is not a number becomes null instead of failing the job.
    """
    key = key or df.columns[0]
    cols = [df[key].cast("string").alias(key)]
    cols += [df[c].try_cast("double").alias(c) for c in df.columns if c != key]
    return df.select(*cols)
