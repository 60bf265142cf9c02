"""Readers that load folders of text files as one row per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from quotemill import filesystem
from quotemill.operators.quotes import parse_quotes
from quotemill.sources.raw_files import find_misnamed_archives, read_plain_files
from quotemill.sources.tables import ANY_FILE_AGE_OPTIONS
from quotemill.workspace import materialize

# File extensions that make Spark's text reader decompress a file.
_CODEC_SUFFIXES = ("bz2", "deflate", "gz", "gzip", "lz4", "snappy", "zst", "zstd")

# Spark's file listing skips in-progress Hadoop shell uploads, and any other file with this suffix.
_IN_PROGRESS_UPLOAD_GLOB = "[!_.]*._COPYING_"

# By default Hadoop looks for a checksum file next to each local file. That fails for names with a
# colon, such as timestamps, and for files modified after Hadoop wrote them.
_NO_LOCAL_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 1 << 20

# Below this file count, reopening the files is faster than writing a compacted copy.
_SMALL_FILE_COUNT_THRESHOLD = 500


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files directly in ``folder`` as one ``(file_name, line_text)`` row per line.

    Only subfolders and names starting with ``_`` or ``.`` are skipped. Lines end at LF, CR or
    CRLF. A file's byte order mark is stripped and invalid UTF-8 is replaced with U+FFFD. Files
    ending in ``.gz``, ``.bz2`` or ``.deflate`` are decompressed if they have the matching header,
    and then fail the scan if corrupt. All others are read as plain text, regardless of extension.
    """
    scan = _load_visible_files(spark, spark.read.format("text"), folder)
    case_insensitive_globs = (
        "".join(f"[{c}{c.upper()}]" for c in suffix) for suffix in _CODEC_SUFFIXES
    )
    if not filesystem.has_matching_entry(
        spark,
        folder,
        f"{{{_IN_PROGRESS_UPLOAD_GLOB},*.{',*.'.join(case_insensitive_globs)}}}",
    ):
        return _select_lines(scan)

    suffix = F.lower(F.substring_index("path", ".", -1))
    candidates = _list_files_with_spark(spark, folder).filter(
        suffix.isin(*_CODEC_SUFFIXES)
    )
    paths = [file.path for file in find_misnamed_archives(candidates).collect()]
    paths += [
        file.path
        for file in filesystem.list_matching_files(
            spark, folder, _IN_PROGRESS_UPLOAD_GLOB
        )
    ]
    if not paths:
        return _select_lines(scan)
    native_scan = scan.filter(
        ~_file_name().isin([path.rpartition("/")[2] for path in paths])
    )
    fallback_scan = read_plain_files(spark.createDataFrame(zip(paths), "path STRING"))
    line = F.make_valid_utf8(F.col("value").cast("string"))
    return _select_lines(native_scan).union(fallback_scan.select("file_name", line))


def read_quote_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quotes in an input folder as ``(file_name, author, quote_text)``."""
    return parse_quotes(read_lines(spark, folder))


def read_quote_folder_compacted(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(author, quote_text)`` for jobs that scan their input repeatedly, such as sorts.

    A folder of many small files is compacted into a table first, so each file is opened only once.
    Large files are cheaper to reread than to copy.
    """
    quotes = read_quote_folder(spark, folder).drop("file_name")
    n_files, n_bytes = filesystem.disk_usage(spark, folder)
    has_many_small_files = (
        n_files >= _SMALL_FILE_COUNT_THRESHOLD and n_bytes < n_files * _OPEN_COST_BYTES
    )
    return materialize(quotes) if has_many_small_files else quotes


def read_partitioned_lines(
    spark: SparkSession, root: str, **partition_types: str
) -> DataFrame:
    """Read the partition columns and ``line_text`` from ``key=value`` subfolders of ``root``."""
    lines = spark.read.text(filesystem.escape_glob(root))
    if not lines.inputFiles():
        lines = lines.withColumns(dict.fromkeys(partition_types, F.lit(None)))
    partition_cols = (
        F.col(name).cast(data_type) for name, data_type in partition_types.items()
    )
    return lines.select(*partition_cols, F.make_valid_utf8("value").alias("line_text"))


def read_lines_stream(
    spark: SparkSession, folder: str, **options: str | int
) -> DataFrame:
    """Stream lines like :func:`read_lines`, regardless of file age.

    ``options`` are passed to the file source. A stream reads each file only once, so it skips
    ``._COPYING_`` uploads until they are renamed. Compression is inferred from the extension alone.
    """
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(folder)
    reader = spark.readStream.format("text").options(**ANY_FILE_AGE_OPTIONS | options)
    return _select_lines(_load_visible_files(spark, reader, folder))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_name`` of every file that :func:`read_lines` would open."""
    return _list_all_files(spark, folder).select(
        F.substring_index("path", "/", -1).alias("file_name")
    )


def folder_fingerprint(spark: SparkSession, folder: str) -> str:
    """Return a digest of the paths, sizes and modification times of an input folder's files."""
    digest = F.hex(F.bit_xor(F.xxhash64("path", "length", "changed")))
    return (
        _list_all_files(spark, folder)
        .select(F.concat_ws("-", F.count("*"), digest))
        .first()[0]
    )


def _list_all_files(spark: SparkSession, folder: str) -> DataFrame:
    files = _list_files_with_spark(spark, folder)
    uploads = filesystem.list_matching_files(spark, folder, _IN_PROGRESS_UPLOAD_GLOB)
    return (
        files.union(spark.createDataFrame(uploads, files.schema)) if uploads else files
    )


def _list_files_with_spark(spark: SparkSession, folder: str) -> DataFrame:
    """List ``(path, length, changed)`` for the visible files Spark finds, without opening them."""
    files = _load_visible_files(spark, spark.read.format("binaryFile"), folder)
    return files.select(
        "path", "length", F.unix_millis("modificationTime").alias("changed")
    )


def _load_visible_files(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Load the non-hidden files directly in ``folder``. Others are pruned before being opened.

    By default, Spark treats a ``key=value`` subfolder as a partition and a ``_spark_metadata``
    subfolder as a streaming sink log, and ignores the sibling files. It skips the log lookup for
    glob paths, so the folder is passed as a glob that matches only itself.
    """
    folder_glob = filesystem.escape_glob(folder).rstrip("/") + "/{/}"
    files = reader.options(recursiveFileLookup=True, **_NO_LOCAL_CHECKSUM_OPTIONS).load(
        folder_glob
    )
    path = F.col("_metadata.file_path")
    depth = filesystem.qualified(spark, folder).rstrip("/").count("/") + 2
    is_hidden = F.col("_metadata.file_name").startswith("_")
    return files.filter((F.substring_index(path, "/", depth) == path) & ~is_hidden)


def _file_name() -> Column:
    escaped = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return F.url_decode(escaped).alias("file_name")


def _select_lines(scan: DataFrame) -> DataFrame:
    return scan.select(_file_name(), F.make_valid_utf8("value").alias("line_text"))
