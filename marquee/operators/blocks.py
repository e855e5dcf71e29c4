"""Block structure of line-oriented logs: which header each line sits under.

A block log is a sequence of lines where a header line (``<id>:``) opens a block
and every following line belongs to it, up to the next header of the same file.
A DataFrame has no line order, so the header has to be carried forward with a
window. One window over a whole file would put that file into one task, and
one file may hold a large share of all lines. The carry therefore runs on two
levels:

1. Lines are cut into chunks: a fixed range of line numbers, in text files counted
   inside each read split. Within each ``(file, chunk)`` a running ``last(ignorenulls)``
   gives every line the nearest earlier header inside its chunk. No window
   partition is ever larger than one chunk, however popular a movie or large a
   file is.
2. A small table with one row per chunk records the chunk's last header. A
   window over that table, per file and ordered by chunk, gives each chunk the
   last header of all earlier chunks; it is joined back on ``(file, chunk)`` to
   fill lines that precede the first header of their chunk.

Level 1 costs one shuffle of the lines. Level 2 reads the lines where they are
stored, before that shuffle: its hash aggregate combines on the map side and moves
about one row per chunk. The join back either broadcasts that table (when Spark
measures it small) or shuffles only that side, since the lines are already
partitioned on ``(file, chunk)``. Headers never carry from one file to another.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import (
    cast_int_fields,
    detect_header_suffix,
    strip_header_suffix,
    trim_fields,
)

# Lines per chunk for inputs that carry line numbers. A window partition holds at
# most this many lines (times the number of deliveries of a file). Spark keeps up to 4,096
# rows of a window partition in a plain buffer and sets up a sorter for more, so a chunk of
# a file that was delivered twice still fits.
DEFAULT_CHUNK_LINES = 1 << 11

# Chunks per group when headers are carried from chunk to chunk; a file of any
# length needs one row per group in the outermost window.
CHUNKS_PER_GROUP = 1 << 12

# A usual size of read splits, whose positions in their file are byte offsets.
SPLIT_BYTES = 1 << 27


_FIXED_WIDTH = (
    T.BooleanType,
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DateType,
    T.TimestampType,
)


def carry_block_key(
    lines: DataFrame,
    unshuffled: DataFrame,
    *,
    file_col: str,
    chunk_cols: Sequence[str],
    order_col: str,
    is_key: Column,
    key_fields: Mapping[str, Column],
    out_col: str,
    window_columns: Mapping[str, Callable[[WindowSpec], Column]] | None = None,
) -> DataFrame:
    """Give every line the key of the nearest key line at or before it in its file.

    Key lines are those where ``is_key`` holds; their key is the struct of
    ``key_fields``. Lines are ordered by ``(*chunk_cols, order_col)`` within
    ``file_col``; ``out_col`` is null before a file's first key line.
    ``window_columns`` adds further columns computed over the same per-chunk
    window, so they share its shuffle and sort.

    ``chunk_cols`` are one number, or two where a file's chunks lie in read splits: the
    split's start and the chunk's number inside it.

    ``lines`` are partitioned by ``(file_col, *chunk_cols)``; ``unshuffled`` are the same
    lines as they are read, from which the per-chunk table is built. That table takes
    fixed-width key fields with ``max_by`` in one hash aggregate; text fields, when there are any, are fetched by a join with the
    (sparse) key lines.
    """
    key = F.when(F.col("_is_key"), F.struct(*[c.alias(n) for n, c in key_fields.items()]))
    staged = lines.withColumn("_is_key", is_key).withColumn("_key", key)
    stored = unshuffled.withColumn("_is_key", is_key).withColumn("_key", key)
    chunk = [file_col, *chunk_cols]
    in_chunk = Window.partitionBy(*chunk).orderBy(order_col)
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    extra = [make(in_chunk).alias(name) for name, make in (window_columns or {}).items()]
    local = staged.select(
        "*", F.last("_key", ignorenulls=True).over(running).alias("_local_key"), *extra
    )

    fields = staged.schema["_key"].dataType.fields
    fixed = [f.name for f in fields if isinstance(f.dataType, _FIXED_WIDTH)]
    other = [f.name for f in fields if f.name not in fixed]
    position = F.when(F.col("_is_key"), F.col(order_col))
    chunk_last = stored.groupBy(*chunk).agg(
        F.max(position).alias("_last_pos"),
        *[F.max_by(F.col(f"_key.{name}"), position).alias(name) for name in fixed],
    )
    if other:
        keyed = (
            stored.where(F.col("_is_key"))
            .select(
                *chunk,
                F.col(order_col).alias("_last_pos"),
                *[F.col(f"_key.{name}").alias(name) for name in other],
            )
            .distinct()
        )
        chunk_last = chunk_last.join(keyed, [*chunk, "_last_pos"], "left")
    chunk_key = F.when(
        F.col("_last_pos").isNotNull(), F.struct(*[F.col(f.name) for f in fields])
    )
    chunk_last = chunk_last.select(*chunk, chunk_key.alias("_chunk_key"))
    if len(chunk_cols) == 1:
        carried = carry_from_earlier(
            chunk_last, file_col=file_col, position_col=chunk_cols[0], key_col="_chunk_key", out_col="_carried_key"
        )
    else:
        carried = _carry_through_splits(chunk_last, file_col, *chunk_cols)
    return (
        local.join(carried, chunk, "left")
        .withColumn(out_col, F.coalesce("_local_key", "_carried_key"))
        .drop("_local_key", "_carried_key", "_key", "_is_key")
    )


def _carry_through_splits(table: DataFrame, file_col: str, split_col: str, chunk_col: str) -> DataFrame:
    """``carry_from_earlier`` for chunks inside read splits: first among the chunks of each
    split, then from the last key of all earlier splits of the file."""
    within = carry_from_earlier(
        table.withColumn("_split", F.struct(file_col, split_col)),
        file_col="_split",
        position_col=chunk_col,
        key_col="_chunk_key",
        out_col="_within_split",
    ).select(F.col(f"_split.{file_col}").alias(file_col), F.col(f"_split.{split_col}").alias(split_col), chunk_col, "_within_split")
    numbered = F.when(F.col("_chunk_key").isNotNull(), F.col(chunk_col))
    splits = table.groupBy(file_col, split_col).agg(F.max_by("_chunk_key", numbered).alias("_split_key"))
    across = carry_from_earlier(
        splits,
        file_col=file_col,
        position_col=split_col,
        key_col="_split_key",
        out_col="_before_split",
        group_size=CHUNKS_PER_GROUP * SPLIT_BYTES,
    )
    return within.join(across, [file_col, split_col]).select(
        file_col, split_col, chunk_col, F.coalesce("_within_split", "_before_split").alias("_carried_key")
    )


def carry_from_earlier(
    table: DataFrame,
    *,
    file_col: str,
    position_col: str,
    key_col: str,
    out_col: str,
    group_size: int = CHUNKS_PER_GROUP,
) -> DataFrame:
    """For each row, the last non-null ``key_col`` among rows of its file at a smaller position.

    ``table`` has one row per ``(file, position)``. Positions are grouped by
    ``group_size``: a window per ``(file, group)`` carries keys inside a group,
    and a window per file over one row per group carries them across groups, so
    no window partition holds more than ``group_size`` rows or one row per group
    of the file, however long the file is.
    """
    grouped = table.withColumn("_group", F.expr(f"`{position_col}` div {int(group_size)}"))
    in_group = Window.partitionBy(file_col, "_group").orderBy(position_col)
    whole_group = in_group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    within = grouped.select(
        file_col,
        position_col,
        "_group",
        F.last(key_col, ignorenulls=True)
        .over(in_group.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_within"),
        F.last(key_col, ignorenulls=True).over(whole_group).alias("_group_last"),
    )
    groups = within.select(file_col, "_group", "_group_last").distinct()
    earlier_groups = (
        Window.partitionBy(file_col).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    )
    across = groups.select(
        file_col,
        "_group",
        F.last("_group_last", ignorenulls=True).over(earlier_groups).alias("_across"),
    )
    return within.join(across, [file_col, "_group"], "left").select(
        file_col, position_col, F.coalesce("_within", "_across").alias(out_col)
    )


def annotate_blocks(
    lines: DataFrame,
    *,
    file_col: str = "source_file",
    order_col: str = "line_no",
    split_col: str | None = None,
    chunk_lines: int = DEFAULT_CHUNK_LINES,
    count_copies: bool = False,
    with_header_text: bool = False,
    line_columns: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Annotate each distinct line of a block log with its block.

    ``lines`` holds ``file_col``, ``order_col`` and ``value``. Rows that repeat a
    ``(file, order)`` position are copies of one line (a file delivered twice)
    and are kept once. Chunks are ranges of ``chunk_lines`` positions. Where ``split_col``
    gives the start of the read split that a line comes from, positions count inside that
    split, and so do chunks; a file that can't be split still has chunks of that size.

    Adds ``Trimmed`` (the line without U+0000-U+0020 at either end),
    ``IsHeader``, ``BlockLine`` (the position of the block's header, null for
    lines before the file's first header) and ``BlockMovieID`` (the header's id
    when it is a valid 32-bit integer). With ``with_header_text``,
    ``BlockHeader`` holds the trimmed header text. With ``count_copies``,
    ``Copies`` counts the rows that shared the position.

    ``line_columns`` adds columns computed from each line's trimmed text
    (for example parsed record fields) right after the shuffle and before the
    window, so that everything after the window only combines ready values. The
    header's id is parsed once on the header line and carried with it.
    """

    def with_header_flag(rows: DataFrame) -> DataFrame:
        return rows.withColumn("Trimmed", trim_fields(F.col("value"))).withColumn(
            "IsHeader", detect_header_suffix(F.col("Trimmed"))
        )

    chunk_cols = ["_chunk"] if split_col is None else [split_col, "_chunk"]
    lines = lines.withColumn("_chunk", F.expr(f"`{order_col}` div {int(chunk_lines)}"))
    # A line without a file belongs to no block.
    lines = lines.where(F.col(file_col).isNotNull())
    # The one shuffle of all lines, on the window's partition key. It moves the stored
    # columns alone; columns parsed below it are computed once per line, after the
    # shuffle, and later filters cannot re-run them.
    staged = with_header_flag(lines.repartition(file_col, *chunk_cols))
    for name, make in (line_columns or {}).items():
        staged = staged.withColumn(name, make(F.col("Trimmed")))
    key_fields = {
        "line": F.col(order_col),
        "movie": cast_int_fields(strip_header_suffix(F.col("Trimmed"))),
    }
    if with_header_text:
        key_fields["text"] = F.col("Trimmed")
    window_columns: dict[str, Callable[[WindowSpec], Column]] = {
        "_repeat": lambda w: F.coalesce(F.lag(order_col).over(w) == F.col(order_col), F.lit(False))
    }
    annotated = carry_block_key(
        staged,
        with_header_flag(lines),
        file_col=file_col,
        chunk_cols=chunk_cols,
        order_col=order_col,
        is_key=F.col("IsHeader"),
        key_fields=key_fields,
        out_col="_block",
        window_columns=window_columns,
    )
    if count_copies:
        same_line = Window.partitionBy(file_col, *chunk_cols, order_col)
        annotated = annotated.withColumn("Copies", F.count(F.lit(1)).over(same_line))
    annotated = (
        annotated.where(~F.col("_repeat"))
        .withColumn("BlockLine", F.col("_block.line"))
        .withColumn("BlockMovieID", F.col("_block.movie"))
    )
    if with_header_text:
        annotated = annotated.withColumn("BlockHeader", F.col("_block.text"))
    return annotated.drop("_block", "_repeat", "_chunk")


def annotate_line_blocks(lines: DataFrame, *, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """One row per distinct line with its header flag and its block's header text."""
    return annotate_blocks(lines, chunk_lines=chunk_lines, with_header_text=True).select(
        "source_file", "line_no", "value", "IsHeader", "BlockHeader"
    )
