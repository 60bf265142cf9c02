"""Writers for line-delimited UTF-8 text. Every writer overwrites its output folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.joins import get_shuffle_partitions

BYTE_ORDER_MARK = "\ufeff"

# monotonically_increasing_id() stores the row index within a task in its lower 33 bits.
_ROW_IN_TASK_MASK = (1 << 33) - 1

# Part file numbers are padded to five digits. Beyond this limit, names no longer sort in order.
_MAX_FILES = 100_000


def sort_for_output(
    df: DataFrame, *keys: Column | str, single_file: bool = False
) -> DataFrame:
    """Sort rows so that the output files, read in name order, are ascending by ``keys``.

    ``single_file`` moves all rows into one partition; use it only for small reports.
    """
    if single_file:
        return df.repartition(1).sortWithinPartitions(*keys)
    if get_shuffle_partitions(df) > _MAX_FILES:
        return df.repartitionByRange(_MAX_FILES, *keys).sortWithinPartitions(*keys)
    return df.orderBy(*keys)


def write_lines(df: DataFrame, line: Column, folder: str) -> None:
    """Write ``line`` for every row, preserving row order, with one file per partition."""
    _write(df.select(_escape_leading_bom(line, _is_first_row_in_task())), folder)


def write_report(
    df: DataFrame,
    key: Column | str,
    line: Column,
    folder: str,
    *,
    single_file: bool = False,
) -> None:
    """Write ``line`` for every row, sorted by ``key`` in ascending UTF-8 byte order."""
    write_lines(sort_for_output(df, key, single_file=single_file), line, folder)


def write_reports(
    df: DataFrame, partition_cols: Sequence[str], key: str, line: Column, root: str
) -> None:
    """Write one sorted report per value of ``partition_cols``, in ``name=value`` subfolders."""
    is_first_line = _is_first_row_in_task()
    has_leading_bom = F.col(key).startswith(BYTE_ORDER_MARK)
    if not df.filter(has_leading_bom).isEmpty():
        first_keys = df.groupBy(*partition_cols).agg(
            F.min(key).alias(key), F.lit(True).alias("is_first")
        )
        df = df.join(first_keys.filter(has_leading_bom), [*partition_cols, key], "left")
        is_first_line |= F.col("is_first").isNotNull()
    _write(
        df.orderBy(*partition_cols, key).select(
            *partition_cols, _escape_leading_bom(line, is_first_line)
        ),
        root,
        partition_cols,
    )


def _is_first_row_in_task() -> Column:
    return F.monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK) == 0


def _escape_leading_bom(line: Column, is_first_line: Column) -> Column:
    """Prepend a BOM if a file's data starts with U+FEFF, since readers strip the first one."""
    needs_bom = is_first_line & line.startswith(BYTE_ORDER_MARK)
    return (
        F.when(needs_bom, F.concat(F.lit(BYTE_ORDER_MARK), line))
        .otherwise(line)
        .alias("line")
    )


def _write(lines: DataFrame, folder: str, partition_cols: Sequence[str] = ()) -> None:
    writer = lines.write.options(maxRecordsPerFile=0, partitionOverwriteMode="static")
    writer.save(
        folder,
        format="text",
        mode="overwrite",
        partitionBy=list(partition_cols) or None,
    )
