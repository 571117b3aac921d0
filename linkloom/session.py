"""Where intermediate tables live, and how lineage is cut.

Iterative jobs (rank rounds, component labelling, walks) cut their lineage
by writing reliable checkpoints or Parquet tables into the shared folder the
cluster names in ``spark.checkpoint.dir``.  Nothing is kept on an executor's
local disk only, so losing an executor costs at most a recomputation from
the last written table.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    It is read from the session.  Only a local-mode session without one gets
    a fresh temporary folder, so tests and laptop runs work unconfigured;
    a cluster session must name ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="linkloom-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused location under the shared folder."""
    return os.path.join(shared_dir(spark), "linkloom", f"{name}-{uuid.uuid4().hex}")


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a scan of it.

    This cuts the lineage at a table that survives executor loss.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_and_free(df: DataFrame, path: str) -> DataFrame:
    """Like :func:`write_and_read`, and lets Spark delete the shuffle files behind ``df``.

    Spark deletes them once the JVM has collected the garbage of the finished job.  Without
    that, they pile up over the steps of a long job.
    """
    table = write_and_read(df, path)
    df.sparkSession.sparkContext._jvm.System.gc()
    return table


def delete_table(spark: SparkSession, path: str) -> None:
    """Delete a table that the running job wrote to the shared folder and no longer needs."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def checkpoint(
    df: DataFrame, *keys: str, partitions: int | None = None, adaptive: bool = True
) -> DataFrame:
    """Reliable checkpoint of ``df`` in the shared folder.

    The frame is cached and computed under the session's own settings, so
    adaptive execution still splits skewed joins and aggregations inside it,
    and then written.  With ``keys``, the stored frame is hash-partitioned by
    them into ``partitions`` parts (the shuffle partition count by default),
    sorted by them, and reports both, so later joins on the same keys neither
    shuffle nor sort it.  Only that final repartition-and-store step runs with
    adaptive execution paused, because an adaptive plan does not report its
    final partitioning up front.  ``adaptive=False`` pauses it for the whole
    computation, for frames whose partition layout must stay exactly as
    planned (for example a range sort that is numbered afterwards).
    """
    spark = df.sparkSession
    shared_dir(spark)
    setting = spark.conf.get("spark.sql.adaptive.enabled")
    cached = df.persist()
    try:
        if keys:
            cached.count()
            n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
            target = cached.repartition(n, *keys).sortWithinPartitions(*keys)
        else:
            target = cached
        if keys or not adaptive:
            spark.conf.set("spark.sql.adaptive.enabled", "false")
        return target.checkpoint(eager=True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", setting)
        cached.unpersist()
