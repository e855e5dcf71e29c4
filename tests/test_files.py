"""Text-file sources and CSV sinks round-trip their data."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from lines import expected_ratings
from marquee.operators.rating_lines import classify_rating_lines, rating_rows
from marquee.sources import tables
from marquee.sinks import files


def _write(folder: str, files: dict[str, list[str]]) -> None:
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write("".join(f"{line}\n" for line in lines))


def test_month_partitions_overwrite_only_what_is_written(spark, scratch):
    import datetime as dt

    from marquee.sinks.tables import write_partitioned_by_month

    schema = "MovieID int, CustomerID int, Rating int, Date date"
    first = spark.createDataFrame(
        [(1, 1, 5, dt.date(2005, 1, 3)), (1, 2, 4, dt.date(2005, 1, 9)), (2, 1, 3, dt.date(2005, 2, 1))], schema
    )
    written = {tuple(r[:2]): r[2] for r in write_partitioned_by_month(first, f"{scratch}/t").collect()}
    assert written == {(2005, 1): 2, (2005, 2): 1}
    second = spark.createDataFrame([(3, 3, 1, dt.date(2005, 2, 20))], schema)
    written = {tuple(r[:2]): r[2] for r in write_partitioned_by_month(second, f"{scratch}/t").collect()}
    assert written == {(2005, 2): 1}
    table = spark.read.parquet(f"{scratch}/t")
    assert sorted((r["RatingMonth"], r["MovieID"]) for r in table.collect()) == [(1, 1), (1, 1), (2, 3)]


def test_carriage_returns_inside_lines_stay(spark, scratch):
    with open(f"{scratch}/titles.txt", "w", newline="") as file:
        file.write("1,1999,One\rTwo\n2,2000,Three\r\n")
    values = [r.value for r in tables.scan_title_catalog(spark, f"{scratch}/titles.txt").collect()]
    assert sorted(values) == ["1,1999,One\rTwo", "2,2000,Three\r"]


def test_union_by_name_keeps_duplicates_and_matches_names(spark):
    left = spark.createDataFrame([(1, "a")], "id int, name string")
    right = spark.createDataFrame([("a", 1), ("b", 2)], "name string, id int")
    assert sorted(map(tuple, tables.union_by_name([left, right]).collect())) == [(1, "a"), (1, "a"), (2, "b")]


def test_unsplittable_text_has_bounded_windows(spark, scratch):
    import gzip

    block = ["7:"] + [f"{c},{1 + c % 5},2005-01-{1 + c % 28:02d}" for c in range(5000)]
    files = {"a.txt": ["1,1,2001-01-01", *block, "bad:", "1,1,2001-01-01"], "b.txt": block[1:] + block}
    os.makedirs(f"{scratch}/logs")
    for name, lines in files.items():
        with gzip.open(f"{scratch}/logs/{name}.gz", "wt", encoding="utf-8", newline="") as out:
            out.write("".join(f"{line}\n" for line in lines))
    lines = tables.scan_rating_files(spark, f"{scratch}/logs")
    found = classify_rating_lines(lines, split_col="split_start", order_col="split_pos", chunk_lines=100)
    assert sorted(tuple(r) for r in rating_rows(found).collect()) == expected_ratings(files)
    windows = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Window [" in line]
    assert any("split_start" in line and "_chunk" in line for line in windows)


def test_a_missing_column_is_an_error(spark):
    with pytest.raises(AnalysisException):
        tables.union_by_name([spark.range(1), spark.range(1).withColumnRenamed("id", "other")]).collect()


def test_marks_return_in_any_store_and_at_any_split_size(spark, scratch):
    import gzip

    lines = [f"{c},5,2004-03-01" for c in range(300)]
    files = {name: ["\ufeff1:", *lines] if "marked" in name else ["2:", *lines] for name in ("marked a", "b", "marked c", "d")}
    _write(f"{scratch}/logs", files)
    with gzip.open(f"{scratch}/logs/marked.gz", "wt", encoding="utf-8", newline="") as out:
        out.write("\ufeff3:\n")
    expected = sorted(line for lines in files.values() for line in lines) + ["\ufeff3:"]
    # A file system that only Hadoop opens, which shows the same folder.
    store = f"fs.viewfs.mounttable.marks{os.path.basename(scratch)}"
    spark.sparkContext._jsc.hadoopConfiguration().set(f"{store}.link./in", f"file://{scratch}/logs")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for folder in (f"{scratch}/logs", f"viewfs://{store.rsplit('.', 1)[1]}/in"):
            for size in ("128MB", "1000"):
                spark.conf.set("spark.sql.files.maxPartitionBytes", size)
                found = tables.scan_rating_files(spark, folder)
                assert sorted(row.value for row in found.collect()) == sorted(expected), (folder, size)
                assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_an_empty_table_has_no_months(spark, scratch):
    from marquee.sinks.tables import write_partitioned_by_month

    empty = spark.createDataFrame([], "MovieID int, Date date")
    assert write_partitioned_by_month(empty, f"{scratch}/t").collect() == []
