"""Batch ingest of a growing folder of rating files, each file once.

Every run appends to a table of typed ratings with line lineage and records the
files it ingested in a ledger beside the table. A run parses only files whose
``source_file`` no earlier run ingested, so rerunning over the same or a grown
folder never adds a line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators import rating_lines
from marquee.sinks.files import HadoopFiles

LINEAGE = ("source_file", "line_no")


def ingested_ratings(spark, table_dir: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/ratings").drop("run")


def ingest_new_rating_files(lines: DataFrame, table_dir: str) -> DataFrame:
    """Append the ratings of files not ingested before; returns the whole table."""
    spark = lines.sparkSession
    ledger_dir = f"{table_dir}/ledger"
    files = HadoopFiles(spark, table_dir)
    if files.any_part(f"{ledger_dir}/run=*"):
        ledger = spark.read.parquet(ledger_dir)
        run = (ledger.agg(F.max("run")).first()[0] or 0) + 1
        fresh = lines.join(ledger.select("source_file").distinct(), "source_file", "left_anti")
    else:
        run, fresh = 1, lines
    classified = rating_lines.classify_rating_lines(fresh)
    rating_lines.rating_rows(classified, *LINEAGE).write.mode("overwrite").parquet(
        f"{table_dir}/ratings/run={run}"
    )
    fresh.select("source_file").distinct().write.mode("overwrite").parquet(
        f"{ledger_dir}/run={run}"
    )
    return ingested_ratings(spark, table_dir)
