"""Scans of the input tables, always with declared schemas.

A table is addressed by a folder holding ``<name>.parquet`` (a file or a
folder of part files). Each scan selects the declared columns in order, so
Catalyst prunes the rest and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    return df.select(*[F.col(f.name) for f in schema.fields])


def scan_residents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person snapshot: one or more rows per person."""
    return read_table(spark, tables_dir, "residents")


def scan_move_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type-2 move history: one row per move with its validity interval."""
    return read_table(spark, tables_dir, "move_history")


def scan_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "registrations")


def scan_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger")


def scan_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "send_receipts")


def scan_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "municipalities")


def scan_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "letter_templates")


def scan_pdf_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pdf_templates")


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an input table as a file stream with its declared schema.

    When ``<name>.parquet`` is a folder of part files, the stream watches
    that folder; when it is a single file, the stream watches ``tables_dir``
    for files named ``<name>.parquet``. Files that land later are picked up
    by the next trigger."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def read_database(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str,
    lower_bound: str,
    upper_bound: str,
    num_partitions: int,
    where: str | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table from a SQL database over JDBC in ``num_partitions``
    parallel range reads of ``partition_column`` (a date or number column).

    ``where`` is a SQL condition sent to the database with every range read
    (for example the two arrival bounds of a cohort), so only matching rows
    cross the network; later DataFrame filters on simple columns are pushed
    down as well."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"(SELECT * FROM {table} WHERE {where}) src" if where else table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", lower_bound)
        .option("upperBound", upper_bound)
        .option("numPartitions", num_partitions)
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
