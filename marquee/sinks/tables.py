"""Parquet table sinks partitioned for later queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

PARTITION_COLUMNS = ("RatingYear", "RatingMonth")


def write_partitioned_by_month(df: DataFrame, table_dir: str, date_col: str = "Date") -> DataFrame:
    """Write ``df`` partitioned by the year and month of ``date_col``.

    Dynamic partition overwrite replaces only the partitions present in
    ``df`` and leaves the others. Rows are clustered by partition with a
    rebalance, so each task writes few files and adaptive execution splits a
    month that holds a large share of the rows across several writers. The months
    written are noted while the rows pass, so the input is computed once and kept nowhere.
    Returns one row per partition written, ``(RatingYear, RatingMonth, Rows)``, read back
    from the table; none when ``df`` is empty.
    """
    spark = df.sparkSession
    keyed = df.withColumn("RatingYear", F.year(date_col)).withColumn(
        "RatingMonth", F.month(date_col)
    )
    written = Observation()
    (
        keyed.hint("rebalance", *PARTITION_COLUMNS)
        .observe(written, F.collect_set(F.struct(*PARTITION_COLUMNS)).alias("months"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(table_dir)
    )
    # One row per month present: a short list.
    months = spark.createDataFrame([tuple(m) for m in written.get["months"]], "RatingYear int, RatingMonth int")
    table = spark.read.schema(keyed.schema).parquet(table_dir)
    return (
        table.join(months, list(PARTITION_COLUMNS), "left_semi")
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("Rows"))
        .select(
            F.col("RatingYear").cast("int"), F.col("RatingMonth").cast("int"), "Rows"
        )
    )
