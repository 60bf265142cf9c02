"""Executor-side reader for plain text files that Spark would mishandle because of their names."""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

_BLOCK_BYTES = 4 << 20

# The 48-bit bzip2 end-of-stream marker, followed by a checksum and up to seven padding bits.
_BZIP2_END_MAGIC = 0x177245385090


def find_misnamed_archives(files: DataFrame) -> DataFrame:
    """Filter ``path`` rows, which all have a compression extension, to the plain text files.

    A file is an archive if it ends in ``.gz``, ``.bz2`` or ``.deflate`` and starts with the
    matching header. On filesystems that Arrow cannot access, only the extension is checked.
    """

    def filter_plain_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                [not _is_archive(path) for path in batch["path"].to_pylist()]
            )

    return files.select("path").mapInArrow(filter_plain_files, "path STRING")


def read_plain_files(files: DataFrame) -> DataFrame:
    """Read each ``path`` in blocks, returning a ``(file_name, value)`` row per line, as bytes."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            fs, fs_path = _resolve_arrow_path(path)
            with fs.open_input_stream(fs_path, compression=None) as stream:
                for lines in _iter_line_blocks(stream):
                    names = pa.repeat(path.rpartition("/")[2], len(lines))
                    yield pa.record_batch(
                        {"file_name": names, "value": pa.array(lines, "binary")}
                    )

    return files.mapInArrow(read_files, "file_name STRING, value BINARY")


def _resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to an Arrow filesystem and a path within it."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _is_archive(path: str) -> bool:
    if not path.endswith((".gz", ".bz2", ".deflate")):
        return False
    try:
        fs, fs_path = _resolve_arrow_path(path)
        file = fs.open_input_file(fs_path)
    except (pa.ArrowException, OSError):
        return True
    with file:
        header = file.read_at(4, 0)
        trailer = file.read_at(11, max(file.size() - 11, 0))
    if path.endswith(".gz"):
        return header.startswith(b"\x1f\x8b")
    if path.endswith(".deflate"):
        return (
            len(header) > 1
            and header[0] & 0x8F == 8
            and int.from_bytes(header[:2], "big") % 31 == 0
        )
    if not re.match(b"BZh[1-9]", header):
        return False
    # Hadoop treats a bzip2 file with no recognizable block as empty, so check for corruption here.
    trailer_bits = int.from_bytes(trailer, "big") >> 32
    if all(
        (trailer_bits >> padding) % (1 << 48) != _BZIP2_END_MAGIC
        for padding in range(8)
    ):
        raise OSError(f"the archive {path} is damaged")
    return True


def _iter_line_blocks(stream: pa.NativeFile) -> Iterator[list[bytes]]:
    buffer = stream.read(len(BOM_UTF8)).removeprefix(BOM_UTF8)
    while block := stream.read(_BLOCK_BYTES):
        buffer += block
        # Keep a trailing CR buffered, as it may be part of a CRLF split across blocks.
        last_line_end = max(buffer.rfind(b"\n"), buffer.rfind(b"\r", 0, -1)) + 1
        yield buffer[:last_line_end].splitlines()
        buffer = buffer[last_line_end:]
    yield buffer.splitlines()
