"""Skew-aware joins against per-key lookup tables."""

from __future__ import annotations

from collections import defaultdict
from copy import copy
from functools import cache, partial
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    StringType,
    StructType,
)

from quotemill.workspace import materialize, materialize_with_totals

BROADCAST_LIMIT_SETTING = "spark.quotemill.broadcastLimitBytes"

# Hot keys are salted into splits small enough that this many fill a task, to balance the load.
_SPLITS_PER_TASK = 4

# Keys are ranked by weight in log-scale bands, with this many bands per doubling of the weight.
_BANDS_PER_DOUBLING = 8

_ROW_OVERHEAD_BYTES = 32
_VALUE_OVERHEAD_BYTES = 16
_VARIABLE_SIZE_TYPES = (StringType, BinaryType, ArrayType, StructType)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Passing it explicitly to ``repartition`` keeps adaptive query execution (AQE) from coalescing
    partitions that are small in bytes but expensive to process.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class LookupTable:
    """A lookup table on ``key``, materialized and sized once to choose a safe join strategy.

    The table is broadcast if its estimated size is within the broadcast limit. Otherwise the join
    shuffles. If ``weight`` names a column with the number of rows each lookup row will match, hot
    keys are then salted in proportion to their weight; without it, AQE splits the skewed
    partitions.

    The ``totals`` aggregates are computed during materialization and stored in ``self.totals``.
    """

    default_limit = 64 << 20

    def __init__(
        self, table: DataFrame, key: str, weight: str | None = None, **totals: Column
    ):
        sizes = (
            _estimate_value_bytes(F.col(field.name), field.dataType)
            for field in table.schema
        )
        row_bytes = sum(sizes, F.lit(_ROW_OVERHEAD_BYTES).cast("long"))
        self.table, self.totals = materialize_with_totals(
            table,
            _rows=F.count("*"),
            _bytes=F.sum(row_bytes),
            _weight=F.sum(weight or F.lit(1)),
            **totals,
        )
        self.key = key
        self.n_rows: int = self.totals.pop("_rows")
        self._measured = self.table
        self._weight = weight
        self._total_weight = self.totals.pop("_weight") or 1
        self._hot_keys: dict[str, dict[int, list[int]]] = {}

        n_bytes = self.totals.pop("_bytes") or 0
        conf = table.sparkSession.conf
        limit = int(conf.get(BROADCAST_LIMIT_SETTING, str(self.default_limit)))
        self.is_small = n_bytes <= limit
        # A shuffle hash join avoids a sort, but each lookup partition must fit in memory.
        self._strategy = (
            "shuffle_hash"
            if n_bytes <= limit * get_shuffle_partitions(table)
            else "merge"
        )
        # Both the hot keys and their lookup rows are broadcast, so each gets half the limit.
        self._is_heavy = cache(
            partial(_hot_key_condition, self.table, weight, row_bytes, limit // 2)
        )

    def keyed_by(self, key: str) -> LookupTable:
        """Return a copy that shares the materialized table but uses a different join key."""
        rekeyed = copy(self)
        rekeyed.key = key
        return rekeyed

    def with_values(self, table: DataFrame) -> LookupTable:
        """Return a copy backed by ``table``, reusing the existing statistics.

        ``table`` must have the same keys and be no larger, so that the statistics stay valid.
        """
        updated = copy(self)
        updated.table = materialize(table)
        return updated

    def join(self, df: DataFrame, how: str = "inner", suffix: str = "") -> DataFrame:
        """Join the lookup table to ``df``, appending ``suffix`` to its columns, including the key.

        ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
        """
        lookup_df = self.table.toDF(*(name + suffix for name in self.table.columns))
        key = self.key + suffix
        if self.is_small:
            return df.join(F.broadcast(lookup_df), key, how)
        if self._weight is None:
            return df.join(lookup_df.hint(self._strategy), key, how)

        # The partition ID spreads duplicate rows. Unlike a random salt, it is stable on retry.
        hashable_cols = (name for name, dtype in df.dtypes if "map<" not in dtype)
        n_salts = self._salt_count(key)
        salt = F.pmod(F.hash(*hashable_cols, F.spark_partition_id()), n_salts)
        salted_df = df.withColumn("_salt", salt)
        with_salt_counts = lookup_df.filter(F.col(key).isNotNull()).withColumn(
            "_n_salts", n_salts
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_n_salts") - 1))
        replicated_df = with_salt_counts.select(
            *lookup_df.columns, all_salts.alias("_salt")
        )
        return salted_df.join(
            replicated_df.hint(self._strategy), [key, "_salt"], how
        ).drop("_salt")

    def join_stored(
        self, df: DataFrame, how: str = "inner", suffix: str = ""
    ) -> DataFrame:
        """Like :meth:`join`, for a ``df`` that is deterministic and cheap to scan twice.

        If the lookup table is too large to broadcast, the rows of as many of its hottest keys as
        fit are still broadcast, and only the remaining keys are shuffled. All lookup rows for a
        key must have the same weight.
        """
        is_hot = None if self.is_small else self._is_heavy()
        if is_hot is None:
            return self.join(df, how, suffix)
        hot_keys = self._measured.filter(is_hot).select(self.key)

        def join_hot_keys(table: DataFrame, key: str, join_type: str) -> DataFrame:
            return table.join(F.broadcast(hot_keys.toDF(key)), key, join_type)

        hot_lookup = copy(self)
        cold_lookup = copy(self)
        key = self.key + suffix
        hot_lookup.table, hot_lookup.is_small = (
            join_hot_keys(self.table, self.key, "semi"),
            True,
        )
        cold_lookup.table = join_hot_keys(self.table, self.key, "anti")
        hot_input = df if how in ("inner", "semi") else join_hot_keys(df, key, "semi")
        cold_joined = cold_lookup.join(join_hot_keys(df, key, "anti"), how, suffix)
        return hot_lookup.join(hot_input, how, suffix).unionByName(cold_joined)

    def join_gathered(self, df: DataFrame, partition_col: str) -> DataFrame:
        """Run an inner :meth:`join_stored` with the result partitioned by ``partition_col``.

        Broadcast lookup values are kept out of that shuffle. Lookup keys must be unique.
        """
        n_partitions = get_shuffle_partitions(df)
        if self.is_small:
            return self.join(df.repartition(n_partitions, partition_col))
        joined = self.join_stored(df)
        is_hot = self._is_heavy()
        if is_hot is None:
            return joined.repartition(n_partitions, partition_col)
        value_cols = self.table.drop(self.key).columns
        masked = joined.withColumns(
            {c: F.when(is_hot, None).otherwise(F.col(c)) for c in value_cols}
        )
        hot_values = self.table.filter(is_hot).select(
            self.key, F.struct(*value_cols).alias("_fact")
        )
        rejoined = masked.repartition(n_partitions, partition_col).join(
            F.broadcast(hot_values), self.key, "left"
        )
        return rejoined.withColumns(
            {c: F.coalesce(c, F.col("_fact")[c]) for c in value_cols}
        ).drop("_fact")

    def _salt_count(self, key: str) -> Column:
        """Return the number of salts for each key. Null keys may go to any partition."""
        if self.key not in self._hot_keys:
            self._hot_keys[self.key] = self._find_hot_keys()
        n_salts = F.when(F.isnull(key), get_shuffle_partitions(self.table))
        for n, hashes in self._hot_keys[self.key].items():
            n_salts = n_salts.when(
                F.expr(f"xxhash64({key}) IN ({', '.join(map(str, hashes))})"), n
            )
        return n_salts.otherwise(1)

    def _find_hot_keys(self) -> dict[int, list[int]]:
        """Return the hashes of keys heavier than one split, grouped by salt count (a power of two).

        The number of hot keys is bounded by the number of splits, regardless of table size.
        """
        split_weight = self._total_weight / (
            _SPLITS_PER_TASK * get_shuffle_partitions(self.table)
        )
        n_splits = (F.sum(self._weight) / split_weight).alias("n_pieces")
        splits_per_key = self._measured.groupBy(F.xxhash64(self.key)).agg(n_splits)
        hashes_by_salt_count = defaultdict(list)
        for key_hash, n in sorted(splits_per_key.filter("n_pieces > 1").collect()):
            hashes_by_salt_count[1 << ceil(log2(n))].append(key_hash)
        return hashes_by_salt_count


def _hot_key_condition(
    facts: DataFrame, weight: str | None, row_bytes: Column, room: int
) -> Column | None:
    """Return a filter for the highest-weight rows that fit in ``room`` bytes, or None if none do."""
    if weight is None or room <= 0:
        return None
    band = F.floor(F.log2(weight) * _BANDS_PER_DOUBLING)
    band_sizes = (
        facts.filter(F.col(weight) > 0).groupBy(band).agg(F.sum(row_bytes)).collect()
    )
    is_hot = None
    for band_index, n_bytes in sorted(band_sizes, reverse=True):
        room -= n_bytes
        if room < 0:
            break
        is_hot = band >= band_index
    return is_hot


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's in-memory size in bytes, erring on the high side."""
    zero = F.lit(0).cast("long")
    if not isinstance(dtype, _VARIABLE_SIZE_TYPES):
        return F.lit(8)
    if isinstance(dtype, StructType):
        size = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in dtype
            ),
            zero,
        )
    elif not isinstance(dtype, ArrayType):
        size = F.octet_length(value)
    elif isinstance(dtype.elementType, _VARIABLE_SIZE_TYPES):
        size = F.aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
        )
    else:
        size = F.size(value).cast("long") * (
            4 if dtype.elementType == FloatType() else 8
        )
    return F.coalesce(size, zero) + _VALUE_OVERHEAD_BYTES
