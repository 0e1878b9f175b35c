"""Session-level helpers: the shared folder for durable state, and intermediate copies in it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_written: list[str] = []


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``.

    Intermediate copies and streaming progress live here, so they survive the
    loss of any executor.  Whoever owns the session chooses the folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return path.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path under the shared folder that no other call gets."""
    return f"{checkpoint_dir(spark)}/tipoff-{purpose}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in any store that Spark reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and continue from that copy.

    Used where a result feeds more than one branch of a plan, so the upstream
    work runs once and a lost executor costs a re-read of the copy.  Unlike
    ``Dataset.checkpoint``, the copy is columnar and compressed.
    ``drop_materialized`` removes the copies once their results are written.
    """
    path = new_folder(df.sparkSession, "copy")
    df.write.parquet(path)
    _written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_materialized(spark: SparkSession) -> None:
    """Delete every copy that ``materialize`` has written in this process."""
    while _written:
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_written.pop())
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
