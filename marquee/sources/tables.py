"""Readers for the line tables and raw text files of a ratings delivery.

Line tables hold one row per physical line with ``source_file``, ``line_no`` and
``value`` (rating logs also carry ``file_modified``). Raw text files are read
whole-line; the file path and the read split come from the scan's ``_metadata``
so that line order can be recovered without a global sort.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sinks.files import HadoopFiles

RATING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("file_modified", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

CATALOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a delivery folder, for example ``rating_lines``."""
    return spark.read.parquet(table_path(tables_dir, name))


def scan_text_lines(spark: SparkSession, path: str | list[str], fmt: str = "text") -> DataFrame:
    """Load a path in a named format; with ``text``, one row per line in ``value``. Only a
    line feed ends a line, so carriage returns stay in the text."""
    return spark.read.format(fmt).option("lineSep", "\n").load(path)


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; duplicates are kept and a missing column is an error."""
    return functools.reduce(DataFrame.unionByName, frames)


BYTE_ORDER_MARK = "\ufeff"


def file_system(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """Arrow's file system for a URI as Spark writes it, and the path inside."""
    scheme, colon, rest = uri.partition(":")
    return pa.fs.FileSystem.from_uri(("s3" if scheme in ("s3a", "s3n") else scheme) + colon + rest)


def _read_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether each file starts with a mark; null where Arrow can't open the store."""
    mark = BYTE_ORDER_MARK.encode("utf-8")
    for batch in batches:
        marked = []
        for uri in batch["uri"].to_pylist():
            try:
                filesystem, path = file_system(uri)
                with filesystem.open_input_stream(path) as stream:
                    marked.append(stream.read(len(mark)) == mark)
            except (pa.ArrowException, OSError):
                marked.append(None)
        yield batch.append_column("marked", pa.array(marked, pa.bool_()))


def files_with_byte_order_mark(spark: SparkSession, paths: str | list[str]) -> list[str]:
    """URIs of the files whose first bytes are a UTF-8 byte-order mark.

    Tasks list the files and read three bytes of each. Files in stores that only Spark's own
    readers can open are read through those, from the driver. Only names of marked or
    unread files are collected, a part of the file list that Spark plans every scan with.
    """
    files = spark.read.format("binaryFile").load(paths).select("path", F.col("_metadata.file_path").alias("uri"))
    heads = files.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(
        _read_heads, "path string, uri string, marked boolean"
    )
    found = heads.where(F.coalesce("marked", F.lit(True))).collect()
    mark = BYTE_ORDER_MARK.encode("utf-8")
    return [
        file.uri for file in found if file.marked or HadoopFiles(spark, file.path).read_head(file.path, len(mark)) == mark
    ]


def _restore_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put a byte-order mark before the first line of every file; lines come as they are read."""
    last = None
    for batch in batches:
        splits = list(zip(batch["source_file"].to_pylist(), batch["split_start"].to_pylist()))
        before = [last, *splits]
        marks = [BYTE_ORDER_MARK if own[1] == 0 and own != earlier else "" for earlier, own in zip(before, splits)]
        last = before[-1]
        value = batch["value"]
        place = batch.schema.get_field_index("value")
        joined = pc.binary_join_element_wise(pa.array(marks, value.type), value, pa.scalar("", value.type))
        yield batch.set_column(place, batch.schema.field(place), joined)


def scan_rating_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Rating log text files as lines with their file, read split and in-split position.

    ``split_start`` is the byte offset of the split a line was read in and
    ``split_pos`` increases with the line's position inside that split, so
    ``(source_file, split_start, split_pos)`` orders the lines of each file. The
    position is assigned directly on the scan, before any shuffle, and is only
    ever compared within one split, never joined on.

    The line reader drops a byte-order mark at the start of a file; the mark is
    part of the delivered first line (it makes a first header malformed). Files are
    therefore looked at when this is called, and those that start with a mark get it back
    while they are read. All other files are scanned without Python.
    """
    text = scan_text_lines(spark, paths)
    file = F.col("_metadata.file_path")

    def placed(lines: DataFrame) -> DataFrame:
        return lines.select(
            file.alias("source_file"),
            F.col("_metadata.file_modification_time").alias("file_modified"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("split_pos"),
            "value",
        )

    marked = files_with_byte_order_mark(spark, paths)
    if not marked:
        return placed(text)
    first = placed(text.where(file.isin(marked)))
    return placed(text.where(~file.isin(marked))).unionByName(first.mapInArrow(_restore_marks, first.schema))


def scan_title_catalog(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Title catalog text files, one whole line per row, empty lines skipped.

    Read as text rather than CSV, so unquoted commas, tabs and quotes never
    split a title, the scan stays splittable and no inference pass runs. The
    title rules need no line order, so each line keeps only its file, read split
    and in-split position as lineage.
    """
    lines = scan_text_lines(spark, path)
    return lines.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("split_pos"),
        "value",
    ).where(F.col("value") != "")
