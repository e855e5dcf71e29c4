"""Shared folders for intermediate tables, staged reports and stream state.

Jobs that cut lineage or stage files write below the folder the cluster names
in ``spark.checkpoint.dir``, which every executor can reach. Each run takes a
fresh sub-folder, so concurrent or repeated runs never share files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder for one run of ``purpose``."""
    return f"{shared_root(spark)}/marquee/{purpose}-{uuid.uuid4().hex}"


# Rows of some megabytes are written out after every few: a writer would else hold a hundred
# of them before it looks at their size, and a reader would take them all back at once.
LARGE_ROWS = {"parquet.block.size": str(16 << 20), "parquet.page.size.row.check.min": "1"}


def materialize(
    df: DataFrame, path: str, partition_by: list[str] | None = None, large_rows: bool = False
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back, cutting its lineage.

    Unlike a local checkpoint, the written table survives the loss of any
    executor, and later stages read only the columns they need. The schema is given,
    so a table without rows, which may have no files, reads back empty. With ``large_rows``, a
    task holds few rows at a time, however many it writes or reads.
    """
    writer = df.write.mode("overwrite").options(**LARGE_ROWS if large_rows else {})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_buckets(df: DataFrame, path: str, column: str) -> DataFrame:
    """``materialize`` in buckets of ``column``, one for each shuffle partition.

    Spark knows how such a table is partitioned: joins and grouped aggregates on ``column``
    between tables written in one session run without a shuffle. The table is registered
    under a name of its own, since only registered tables have buckets.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"buckets_{uuid.uuid4().hex}"
    (
        df.repartition(buckets, column)
        .write.bucketBy(buckets, column)
        .sortBy(column)
        .option("path", path)
        .saveAsTable(name)
    )
    return spark.table(name)
