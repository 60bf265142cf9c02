"""Split rows into contiguous, size-balanced shards using a global prefix sum of row sizes."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.batches import lengths_to_offsets
from quotemill.llm.documents import store, text_or_empty

# Per-record storage overhead: the length prefix that precedes the text.
RECORD_HEADER_BYTES = 8


def record_size() -> Column:
    """Return the ``size`` column: the text's UTF-8 byte length (0 if null) plus the header."""
    return (F.octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES).alias(
        "size"
    )


def prefix_sums(
    df: DataFrame, order: Sequence[str], size_col: str
) -> tuple[DataFrame, int]:
    """Return ``(row, size, bytes_before, rows_before)`` along ``order``, and the total size.

    Rows are range-partitioned. Only the totals, one row per shuffle partition, are collected to
    the driver and broadcast back; running sums within a partition are local to a task.
    """
    row_size = F.greatest(F.col(size_col).cast("long"), F.lit(0)).alias("size")
    sized = df.select(
        F.struct("*").alias("row"), F.struct(*order).alias("place"), row_size
    )
    # Salt with the source partition ID to spread heavily duplicated keys over several ranges.
    partitioned = sized.withColumn("source", F.spark_partition_id()).repartitionByRange(
        "place", "size", "source"
    )
    # Range bounds are resampled on every evaluation, so materialize to keep the partitions stable.
    blocks = store(
        partitioned.select(
            "row", "place", "size", F.spark_partition_id().alias("block")
        )
    )

    totals = blocks.groupBy("block").agg(
        F.sum("size").alias("size"), F.count("*").alias("n")
    )
    totals = totals.toArrow().sort_by("block")
    byte_offsets, row_offsets = (
        lengths_to_offsets(totals[name].to_numpy()) for name in ("size", "n")
    )
    block_offsets = pa.table(
        {
            "block": totals["block"],
            "first_byte": byte_offsets[:-1],
            "first_row": row_offsets[:-1],
        }
    )
    running_window = (
        Window.partitionBy("block")
        .orderBy("place", "size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    bytes_before = (
        F.col("first_byte") + F.sum("size").over(running_window) - F.col("size")
    )
    rows_before = F.col("first_row") + F.count("*").over(running_window) - 1
    cumulative_df = (
        blocks.repartitionById(max(totals["block"].to_pylist(), default=0) + 1, "block")
        .join(F.broadcast(df.sparkSession.createDataFrame(block_offsets)), "block")
        .select(
            "row",
            "size",
            bytes_before.alias("bytes_before"),
            rows_before.alias("rows_before"),
        )
    )
    return cumulative_df, int(byte_offsets[-1])


def assign_balanced_shards(
    df: DataFrame, n_shards: int, order: Sequence[str], size_col: str = "size"
) -> DataFrame:
    """Return ``(row, shard, slot)``: each input row as a struct, its shard and its index there.

    The cumulative size along ``order`` is split into ``n_shards`` equal ranges, and each row goes
    to the range containing its midpoint. A shard therefore deviates from the target size by at
    most the size of the largest row, and a row larger than the target can leave shards empty.
    Slots are consecutive from 0.

    Nulls in ``order`` sort first and ties are broken by size; remaining ties, such as duplicate
    rows, get consecutive positions in arbitrary order. A null or negative size counts as 0. Empty
    input produces empty output. The result does not depend on the input partitioning.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    cumulative_df, total_size = prefix_sums(df, order, size_col)
    doubled_midpoint = "CAST(2 * bytes_before + size AS DECIMAL(20))"
    shard = F.expr(
        f"least({doubled_midpoint} * {n_shards} DIV {max(2 * total_size, 1)}, {n_shards - 1})"
    )
    sharded_df = cumulative_df.select(
        "row", shard.cast("int").alias("shard"), "rows_before"
    )
    shard_offsets = sharded_df.groupBy("shard").agg(
        F.min("rows_before").alias("first_row")
    )
    slot = F.col("rows_before") - F.col("first_row")
    return sharded_df.join(F.broadcast(shard_offsets), "shard").select(
        "row", "shard", slot.alias("slot")
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write :func:`assign_balanced_shards` output to a new ``folder``, as ``shard=N`` partitions.

    A large shard is written by several tasks; reading its files in name order gives slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)
