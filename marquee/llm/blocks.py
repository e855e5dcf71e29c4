"""Comparing the members of a group with each other in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 400
"""Members of a group that are compared with each other, or with as many others."""


class Parts:
    """Disjoint parts of a small group: which of its members are joined so far."""

    def __init__(self, size: int):
        self._parent = list(range(size))

    def find(self, x: int) -> int:
        while self._parent[x] != x:
            self._parent[x] = x = self._parent[self._parent[x]]
        return x

    def join(self, x: int, y: int) -> bool:
        """True if ``x`` and ``y`` were apart."""
        x, y = sorted((self.find(x), self.find(y)))
        self._parent[y] = x
        return x != y


def in_blocks(members: DataFrame, group: str, member: str, size: str) -> DataFrame:
    """``members`` with their block, ``own``, and the pairs of blocks ``low, high`` that each
    takes part in.

    Groups of at most BLOCK members are one block. Larger ones are dealt into blocks
    by a hash of the member, and every two blocks meet in one place.
    """
    blocks = F.ceil(F.col(size) / BLOCK).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    return (
        members.withColumn("own", F.pmod(F.xxhash64(member), blocks).cast("int"))
        .withColumn("other", other)
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("other", size)
        .repartition(group, "low", "high")
        .sortWithinPartitions(group, "low", "high", member)
    )


def groups_of(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Runs of rows with equal leading ``keys`` columns, of sorted batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(keys)]
        change = np.zeros(batch.num_rows, bool)
        for column in columns:
            change[1:] |= column[1:] != column[:-1]
        first = tuple(c[0] for c in columns)
        if held and first != last:
            yield pa.Table.from_batches(held)
            held = []
        starts = [0, *np.flatnonzero(change).tolist()]
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            if start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
        last = tuple(c[-1] for c in columns)
    if held:
        yield pa.Table.from_batches(held)


def link_rows(found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
