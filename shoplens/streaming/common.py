"""Helpers shared by the streaming jobs: snapshot state tables written per micro-batch.

``foreachBatch`` sinks are made exactly-once by keying every write on the
micro-batch id: a batch replayed after a failure overwrites the same folder
with the same rows. A snapshot counts only once its ``_SUCCESS`` marker exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoplens.sources import fs

BACKLOG_BYTES = 256 * 1024 * 1024  # of compressed files in a micro-batch when a whole export is read


def snapshot_name(batch_id: int) -> str:
    return f"batch={batch_id:012d}"


def snapshot_names(spark: SparkSession, root: str, below: int | None = None) -> list[str]:
    """Snapshot folders under ``root``, committed or not, oldest first, optionally before a batch."""
    names = [n for n in fs.list_names(spark, root) if n.startswith("batch=")]
    return [n for n in names if below is None or int(n[len("batch="):]) < below]


def latest_snapshot(spark: SparkSession, root: str, below: int | None = None) -> DataFrame | None:
    """The newest committed snapshot, optionally before a batch."""
    for name in reversed(snapshot_names(spark, root, below)):
        if fs.exists(spark, f"{root}/{name}/_SUCCESS"):
            return spark.read.parquet(f"{root}/{name}")
    return None


def read_files(spark: SparkSession, source: str, schema: str | StructType, files_per_trigger: int = 1,
               bytes_per_trigger: int | None = None) -> DataFrame:
    """Parquet files as a stream, so many to a micro-batch.

    A micro-batch has a price of its own, whatever its size. A feed that delivers small files
    now and then can take them one by one; with ``bytes_per_trigger`` a backlog is cut by
    size instead, and takes no more micro-batches for being in more files.
    """
    limit = {"maxBytesPerTrigger": bytes_per_trigger} if bytes_per_trigger else {"maxFilesPerTrigger": files_per_trigger}
    return spark.readStream.schema(schema).options(**limit).parquet(source)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to drain its input, surfacing failures."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))
