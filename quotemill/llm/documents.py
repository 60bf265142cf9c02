"""Input conventions and shared helpers for the corpus operators.

A *document* is a row with an integer ``doc_id`` and a ``text``. Both are nullable, and ids need
not be unique. Null text is treated as empty. Other columns, regardless of name, are ignored or
passed through unchanged.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill import filesystem
from quotemill.operators.joins import LookupTable
from quotemill.session import overridden
from quotemill.sources.tables import repartition_for_cores
from quotemill.workspace import materialize

KEY_TYPE = "STRUCT<doc_id: BIGINT, text_hash: BIGINT>"

_MATERIALIZE_CONF = {
    # Spark would otherwise retain a result's shuffle files until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: the executor and its Python worker hold several copies of each.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


class CorpusLookup(LookupTable):
    """A lookup with a lower broadcast limit, since executors share memory with Python workers."""

    default_limit = 8 << 20

    def __init__(
        self, table: DataFrame, key: str, weight: str | None = None, **totals: Column
    ):
        with overridden(table.sparkSession, _MATERIALIZE_CONF):
            super().__init__(table, key, weight, **totals)


class ShuffledLookup(CorpusLookup):
    """A lookup that covers much of the corpus and uses the same shuffle join plan at any size."""

    default_limit = LookupTable.default_limit

    def __init__(self, table: DataFrame, key: str, weight: str):
        super().__init__(table, key, weight)
        self.is_small = False


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning for parallelism if ``spread`` is set."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(filesystem.escape_glob(path))
    return repartition_for_cores(df, path) if spread else df


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def document_key() -> Column:
    """Return the ``key`` column used to join results back to their source rows.

    It distinguishes different texts with the same id and, as a struct, also matches null ids.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("text_hash")).alias("key")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``(key, text)`` for every row."""
    return docs.select(document_key(), text_or_empty())


def keyed_bytes(docs: DataFrame) -> DataFrame:
    """Return ``(key, text)`` for every row, with the text as its raw stored bytes."""
    return docs.select(document_key(), text_or_empty().cast("binary").alias("text"))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``(key, row)``, nesting all columns in ``row`` to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and let Spark clean up its shuffle files."""
    with overridden(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df)


def collect(df: DataFrame) -> pa.Table:
    """Collect a small result as an Arrow table, with the same batch size as :func:`store`."""
    with overridden(df.sparkSession, _MATERIALIZE_CONF):
        return df.toArrow()
