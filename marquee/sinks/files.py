"""Access to the Hadoop file system of a path, for renames and listings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

COPY_BYTES = 1 << 26
"""Bytes that are copied as one piece when files are joined by copying."""


def _copy_piece(piece: tuple[str, int, int, str, int]) -> None:
    """Copy ``length`` bytes at ``start`` of one file to a place in another that exists."""
    source, start, length, target, place = piece
    with open(source, "rb") as part, open(target, "r+b") as whole:
        part.seek(start)
        whole.seek(place)
        while length:
            data = part.read(min(length, 1 << 22))
            if not data:
                raise OSError(f"{source} is shorter than it was")
            whole.write(data)
            length -= len(data)


class HadoopFiles:
    """Thin access to the Hadoop file system of a path, without checksum side files."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._spark = spark
        self._jvm = jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)
        if fs.getClass().getName() == "org.apache.hadoop.fs.LocalFileSystem":
            fs = fs.getRawFileSystem()
        self.fs = fs

    def path(self, text: str):
        return self._jvm.org.apache.hadoop.fs.Path(text)

    def exists(self, text: str) -> bool:
        return bool(self.fs.exists(self.path(text)))

    def parts(self, folder: str, suffix: str) -> list[str]:
        statuses = self.fs.listStatus(self.path(folder))
        names = [s.getPath().toString() for s in statuses]
        return sorted(n for n in names if n.rsplit("/", 1)[-1].startswith("part-") and n.endswith(suffix))

    def any_part(self, folders: str) -> bool:
        """Whether a folder that matches the pattern holds a finished data file. A write that
        was stopped leaves a folder without any."""
        return bool(self.fs.globStatus(self.path(f"{folders}/part-*")))

    def finished_batches(self, root: str) -> list[int]:
        """Numbers of the ``batch=<number>`` folders that hold a finished data file."""
        found = self.fs.globStatus(self.path(f"{root}/batch=*/part-*")) or []
        return sorted({int(s.getPath().getParent().getName().split("=")[1]) for s in found})

    def numbered(self, pattern: str) -> list[int]:
        """The numbers in the names of files that match ``pattern``, where it has its ``*``."""
        before, after = pattern.rsplit("/", 1)[-1].split("*")
        names = [s.getPath().getName() for s in self.fs.globStatus(self.path(pattern)) or []]
        middles = [name[len(before) : len(name) - len(after)] for name in names]
        return sorted(int(middle) for middle in middles if middle.isdigit())

    def can_concatenate(self, folder: str) -> bool:
        """Whether files can be joined by the store itself, or by tasks that each write a place
        of the joined file, as on mounted disks."""
        return self._mounted() or bool(self.fs.hasPathCapability(self.path(folder), "fs.capability.paths.concat"))

    def _mounted(self) -> bool:
        return self.fs.getUri().getScheme() == "file"

    def concatenate(self, first: str, others: list[str]) -> None:
        """Append ``others`` to the file ``first``, in this order; they are gone afterwards."""
        if self._mounted():
            self._copy_side_by_side(first, others)
            return
        paths = self._gateway.new_array(self._jvm.org.apache.hadoop.fs.Path, len(others))
        for place, other in enumerate(others):
            paths[place] = self.path(other)
        self.fs.concat(self.path(first), paths)

    def _copy_side_by_side(self, first: str, others: list[str]) -> None:
        local = lambda text: self.path(text).toUri().getPath()
        end, pieces = self.fs.getFileStatus(self.path(first)).getLen(), []
        for other in others:
            size = self.fs.getFileStatus(self.path(other)).getLen()
            for start in range(0, size, COPY_BYTES):
                pieces.append((local(other), start, min(COPY_BYTES, size - start), local(first), end + start))
            end += size
        if pieces:
            context = self._spark.sparkContext
            tasks = min(len(pieces), 4 * context.defaultParallelism)
            context.parallelize(pieces, tasks).foreach(_copy_piece)
        for other in others:
            self.fs.delete(self.path(other), False)

    def write_text(self, text: str, path: str) -> None:
        """Put a small UTF-8 file in place, whole or not at all."""
        staged = f"{path}.{uuid.uuid4().hex}"
        stream = self.fs.create(self.path(staged), False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        self.replace(staged, path)

    def read_text(self, path: str) -> str:
        stream = self.fs.open(self.path(path))
        try:
            return bytes(self._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(stream)).decode("utf-8")
        finally:
            stream.close()

    def read_head(self, path: str, length: int) -> bytes:
        """The first bytes of a file, unpacked where its name tells how it is compressed."""
        codecs = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(self._conf)
        codec = codecs.getCodec(self.path(path))
        stream = self.fs.open(self.path(path))
        try:
            plain = stream if codec is None else codec.createInputStream(stream)
            return bytes(byte for byte in (plain.read() for _ in range(length)) if byte >= 0)
        finally:
            stream.close()

    def mkdirs(self, folder: str) -> None:
        self.fs.mkdirs(self.path(folder))

    def delete_tree(self, folder: str) -> None:
        self.fs.delete(self.path(folder), True)

    def replace(self, src: str, dst: str) -> None:
        """Move ``src`` onto ``dst`` in one rename, replacing an existing ``dst``.

        On a local file system this is one POSIX rename, atomic and without
        checksum side files; elsewhere a plain rename, or Hadoop's rename with
        overwrite when the target exists.
        """
        source, target = self.path(src), self.path(dst)
        if source.toUri().getScheme() in (None, "file") and target.toUri().getScheme() in (None, "file"):
            os.replace(source.toUri().getPath(), target.toUri().getPath())
        elif not self.fs.rename(source, target):
            if not self.fs.exists(target):
                raise OSError(f"could not rename {src} to {dst}")
            rename = self._jvm.org.apache.hadoop.fs.Options.Rename
            options = self._gateway.new_array(rename, 1)
            options[0] = rename.OVERWRITE
            context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
                target.toUri(), self._conf
            )
            context.rename(source, target, options)
        if not self.fs.exists(target) or self.fs.exists(source):
            raise OSError(f"rename of {src} to {dst} did not complete")
