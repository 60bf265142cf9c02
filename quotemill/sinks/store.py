"""Incrementally updated, merge-on-read Parquet tables with atomic commits.

A batch writes only its changed rows, to ``<folder>/<table>/<version>``, followed by one commit
marker for all tables. Readers merge only committed versions, so a partially written batch is
never visible and is overwritten on retry.

Compaction is tiered: every 8th batch compacts the last 8 into one version, every 64th the last
64, and so on. Read and write amplification both grow only logarithmically. Obsolete versions are
never deleted: see :meth:`Store.live_versions`.

A table can be hash-bucketed by one column, so that a batch reads only the buckets containing its
keys. Each marker records its version's bucket count, so the count can be raised as the store grows.

A store supports only one writer at a time.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill import filesystem
from quotemill.operators.joins import LookupTable
from quotemill.workspace import run_concurrently

logger = logging.getLogger(__name__)

BUCKETS_SETTING = "spark.quotemill.storeBuckets"
DEFAULT_BUCKETS = 32

_VERSION = "_version"
_BUCKET = "_bucket"

# Number of hash slots. Each version maps slots to buckets modulo its own bucket count.
_N_SLOTS = 1 << 16

# Number of versions merged per compaction tier. Existing stores' on-disk layout depends on it.
_COMPACTION_FAN_IN = 8


@dataclass(frozen=True)
class Table:
    """An append-only table. ``schema`` is a DDL string and ``bucket_by`` is one of its columns."""

    schema: str
    key: tuple[str, ...] = ()
    bucket_by: str | None = None

    def merge(self, changes: DataFrame) -> DataFrame:
        """Merge the changes from multiple versions into their net result."""
        return changes

    def _values(self, changes: DataFrame) -> list[str]:
        return [name for name in changes.columns if name not in (*self.key, _VERSION)]


class SummedTable(Table):
    """A table that sums deltas per key. Keys whose values all sum to zero are dropped."""

    def merge(self, changes: DataFrame) -> DataFrame:
        value_cols = self._values(changes)
        sums = changes.groupBy(*self.key).agg(
            *(F.sum(name).alias(name) for name in value_cols)
        )
        return sums.filter(" OR ".join(f"{name} != 0" for name in value_cols))


class UpsertedTable(Table):
    """A table that upserts changes by key, keeping the values from the latest version."""

    def merge(self, changes: DataFrame) -> DataFrame:
        latest = (
            F.max_by(name, _VERSION).alias(name) for name in self._values(changes)
        )
        return changes.groupBy(*self.key).agg(*latest)


@dataclass(frozen=True)
class Store:
    """A set of ``tables`` in ``folder`` that are committed together atomically."""

    spark: SparkSession
    folder: str
    tables: dict[str, Table]

    def next_version(self) -> int:
        """Return the number of commits so far. Uses binary search, as listing markers is slow."""
        committed, missing = -1, 0
        while filesystem.exists(self.spark, self._marker(missing)):
            committed, missing = missing, 2 * missing + 1
        while missing - committed > 1:
            middle = (committed + missing) // 2
            if filesystem.exists(self.spark, self._marker(middle)):
                committed = middle
            else:
                missing = middle
        return missing

    def live_versions(self) -> set[int]:
        """Return the versions in the current snapshot. Other versions' data is obsolete."""
        return _live_versions_after(self.next_version())

    def read(self, name: str, only: LookupTable | None = None) -> DataFrame:
        """Read a table's current rows, optionally filtered to the keys in the ``only`` lookup.

        The lookup key must be the table's bucket column. Other buckets are pruned, and Parquet
        min/max statistics are used to skip data outside the key range.
        """
        versions = self.live_versions()
        if only is None:
            changes = self._changes(name, versions)
        elif only.key != self.tables[name].bucket_by:
            raise ValueError(f"the table {name} is not bucketed by {only.key}")
        else:
            key = F.col(only.key)
            key_stats = only.table.agg(
                F.collect_set(_hash_slot(key)), F.min(key), F.max(key)
            )
            slots, min_key, max_key = key_stats.first()
            candidates = self._changes(name, versions, slots).filter(
                key.between(min_key, max_key)
            )
            changes = only.join(candidates, "semi").select(candidates.columns)
        merged = self.tables[name].merge(changes) if len(versions) > 1 else changes
        return merged.select(changes.columns[:-1])

    def commit(self, **changes: DataFrame) -> None:
        """Commit one batch. Every table needs a DataFrame of changes, at most one row per key."""
        version = self.next_version()
        versions_to_compact = _live_versions_after(version) - _live_versions_after(
            version + 1
        )
        version_col = F.lit(version).cast("long")
        n_buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))

        def write_table(name: str) -> None:
            table = self.tables[name]
            df = changes[name].withColumn(_VERSION, version_col)
            if versions_to_compact:
                df = table.merge(
                    self._changes(name, versions_to_compact).unionByName(df)
                )
                df = df.withColumn(_VERSION, version_col)
            writer = df.write
            if table.bucket_by:
                bucket = _hash_slot(F.col(table.bucket_by)) % n_buckets
                df = df.withColumn(_BUCKET, bucket).hint("rebalance", _BUCKET)
                df = df.sortWithinPartitions(_BUCKET, table.bucket_by)
                writer = df.write.partitionBy(_BUCKET).option(
                    "partitionOverwriteMode", "static"
                )
            writer.parquet(self._data(name, version), mode="overwrite")

        run_concurrently(
            self.spark, *(partial(write_table, name) for name in self.tables)
        )
        filesystem.write_marker(self.spark, self._marker(version), str(n_buckets))
        logger.info("committed version %d of %s", version, self.folder)

    def _changes(
        self, name: str, versions: set[int], slots: list[int] | None = None
    ) -> DataFrame:
        schema = f"{self.tables[name].schema}, {_VERSION} BIGINT, {_BUCKET} INT"

        def read_version(version: int) -> DataFrame:
            folder = filesystem.escape_glob(self._data(name, version))
            df = self.spark.read.schema(schema).parquet(folder)
            if slots and (
                n_buckets := filesystem.read_marker(self.spark, self._marker(version))
            ):
                buckets = {slot % int(n_buckets) for slot in slots}
                return df.filter(f"{_BUCKET} IN ({', '.join(map(str, buckets))})")
            return df

        empty_df = self.spark.read.schema(schema).parquet().limit(0)
        return reduce(
            DataFrame.union, map(read_version, sorted(versions)), empty_df
        ).drop(_BUCKET)

    def _data(self, name: str, version: int) -> str:
        return f"{self.folder}/{name}/{version:010d}"

    def _marker(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:010d}"


def _hash_slot(value: Column) -> Column:
    """Hash a value as a string, so that an ID maps to the same slot for any integer type."""
    return F.pmod(F.hash(value.cast("string")), _N_SLOTS)


def _live_versions_after(n_commits: int) -> set[int]:
    versions, span = set(), 1
    while n_commits:
        while n_commits % (span * _COMPACTION_FAN_IN) == 0:
            span *= _COMPACTION_FAN_IN
        versions.add(n_commits - 1)
        n_commits -= span
    return versions
