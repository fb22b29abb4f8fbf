"""Generic readers and writers for Parquet, CSV and JSON tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoplens.sources import fs
from shoplens.sources.schemas import STORE_SCHEMAS


def read_table(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: str | None = None, options: dict | None = None) -> DataFrame:
    """Read a table export.

    Parquet carries its own schema, but when ``schema`` is given it is applied
    so later jobs see declared types. CSV and JSON must come with a schema and
    are read in FAILFAST mode: a malformed row stops the load instead of turning
    silently into nulls.
    """
    reader = spark.read.format(fmt)
    if fmt in ("csv", "json"):
        if schema is None:
            raise ValueError(f"{fmt} input needs a declared schema")
        reader = reader.option("mode", "FAILFAST")
        if fmt == "csv":
            reader = reader.option("header", "true")
    if schema is not None:
        reader = reader.schema(schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def store_table_path(data_dir: str, name: str) -> str:
    """Location of a raw store table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def store_stream_path(data_dir: str, name: str) -> str:
    """A streaming source path for one exported table file.

    File stream sources take a folder or a glob pattern; a character class on
    the last letter makes a pattern that matches exactly the one file.
    """
    path = store_table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_store_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the store's raw tables from ``data_dir`` with its declared schema."""
    return read_table(spark, store_table_path(data_dir, name), "parquet", STORE_SCHEMAS[name])


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: Sequence[str] = (), mode: str = "error",
                options: dict | None = None) -> None:
    """Save a result or a customer list.

    ``mode="overwrite"`` together with ``partition_by`` replaces only the
    partitions present in ``df`` (dynamic partition overwrite), so a rerun for
    a date range never duplicates and never touches other dates.
    """
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if mode == "overwrite":
            writer = writer.option("partitionOverwriteMode", "dynamic")
    if fmt == "csv":
        writer = writer.option("header", "true")
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(path)


def replace_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the new version of a table; returns the version's folder.

    Each version is a whole table in a folder of its own below ``path``, so nothing of
    an earlier one shows through, and readers see the old version until the new one is
    complete. Earlier versions stay until their owner removes them.
    """
    spark = df.sparkSession
    taken = [int(n[1:]) for n in fs.list_names(spark, path) if n[0] == "v" and n[1:].isdigit()]
    version = f"{path.rstrip('/')}/v{max(taken, default=0) + 1:08d}"
    write_table(df, version, fmt, partition_by)
    return version


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the latest complete version written by :func:`replace_table`."""
    for name in reversed(fs.list_names(spark, path)):
        if name[0] == "v" and name[1:].isdigit() and fs.exists(spark, f"{path}/{name}/_SUCCESS"):
            return f"{path}/{name}"
    raise ValueError(f"{path} has no complete version")


def read_current(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The latest complete version of a Parquet table written by :func:`replace_table`.

    A partitioned table without rows has no files to take a schema from, so pass one
    where that can happen.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(current_version(spark, path))
