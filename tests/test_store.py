import pytest
from pyspark.sql import functions as F

from quotemill.operators.joins import LookupTable
from quotemill.sinks.store import (
    BUCKETS_SETTING,
    Store,
    SummedTable,
    Table,
    UpsertedTable,
)
from tests.support.fixtures import settings
from tests.support.results import sort_rows, collect_sorted_rows

SCHEMA = "name STRING, n BIGINT"
TABLES = {
    "log": Table(SCHEMA),
    "sums": SummedTable(SCHEMA, ("name",), bucket_by="name"),
    "latest": UpsertedTable(SCHEMA, ("name",)),
}


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path), TABLES)


def commit(store, *rows):
    df = store.spark.createDataFrame(rows, SCHEMA).coalesce(1)
    store.commit(**dict.fromkeys(TABLES, df))


def names(store, *keys):
    return LookupTable(store.spark.createDataFrame(zip(keys), "name STRING"), "name")


def test_new_store_is_empty(store):
    assert store.next_version() == 0
    assert all(collect_sorted_rows(store.read(name)) == [] for name in TABLES)


def test_append_sum_and_upsert_merge_semantics(store):
    first_batch = [("a", 1), ("b", 2), ("c", 3)]
    second_batch = [("a", 4), ("b", -2), ("c", None)]
    commit(store, *first_batch)
    commit(store, *second_batch)
    assert collect_sorted_rows(store.read("log")) == sort_rows(
        first_batch + second_batch
    )
    assert collect_sorted_rows(store.read("sums")) == [("a", 5), ("c", 3)]
    assert collect_sorted_rows(store.read("latest")) == second_batch
    assert collect_sorted_rows(store.read("sums", only=names(store, "a"))) == [("a", 5)]


def test_key_lookup_across_versions_with_different_bucket_counts(spark, store):
    for n_buckets in ("3", "7"):
        with settings(spark, {BUCKETS_SETTING: n_buckets}):
            commit(store, *((name, 1) for name in "abcdefgh"))
    assert collect_sorted_rows(
        store.read("sums", only=names(store, "b", "g", "z"))
    ) == [("b", 2), ("g", 2)]
    assert collect_sorted_rows(store.read("sums", only=names(store))) == []


def test_failed_commit_is_atomic_and_retryable(spark, store):
    commit(store, ("a", 1))
    valid_df = spark.createDataFrame([("a", 10)], SCHEMA)
    failing_df = valid_df.withColumn("n", F.raise_error("made to fail").cast("long"))
    with pytest.raises(Exception, match="made to fail"):
        store.commit(log=valid_df, sums=valid_df, latest=failing_df)
    assert all(collect_sorted_rows(store.read(name)) == [("a", 1)] for name in TABLES)
    commit(store, ("a", 10))
    assert collect_sorted_rows(store.read("sums")) == [("a", 11)]


def test_compaction_preserves_data_and_earlier_snapshots(store):
    changes = [(f"key{n % 3}", n) for n in range(1, 19)]
    commit(store, changes[0])
    snapshot_df = store.read("log")
    for change in changes[1:]:
        commit(store, change)
    assert store.next_version() == 18
    assert store.live_versions() == {7, 15, 16, 17}
    assert collect_sorted_rows(store.read("log")) == sort_rows(changes)
    assert collect_sorted_rows(store.read("latest")) == sort_rows(changes[-3:])
    assert collect_sorted_rows(store.read("sums")) == [
        ("key0", 63),
        ("key1", 51),
        ("key2", 57),
    ]
    assert collect_sorted_rows(snapshot_df) == changes[:1]
