"""Counts per author and word, updated incrementally as quotes are upserted or deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.joins import LookupTable
from quotemill.operators.quotes import (
    select_as_quotes,
    deduplicate_records,
    word_occurrences,
)
from quotemill.operators.ranking import top_per_group
from quotemill.sinks.store import Store, SummedTable, UpsertedTable
from quotemill.sources.tables import SCHEMAS
from quotemill.workspace import materialize, scratch_scope

PUT = "put"
DELETE = "delete"

TABLES = {
    # Deletes leave a tombstone (null author and text), so an older put cannot restore the quote.
    "quotes": UpsertedTable(
        "quote_id BIGINT, author STRING, quote_text STRING, is_deleted BOOLEAN, "
        "last_edit STRUCT<edited_at: TIMESTAMP_NTZ, edit_id: BIGINT>",
        ("quote_id",),
        bucket_by="quote_id",
    ),
    "counts": SummedTable("author STRING, word STRING, n BIGINT", ("author", "word")),
    "rejected_edits": UpsertedTable(SCHEMAS["quote_edits"], ("edit_id",)),
}


class EditedQuoteStore:
    """Quotes and their word counts, stored in ``store_dir``.

    Each quote records its last applied edit and is only replaced by a newer one, so out-of-order
    and duplicate edits are safe. Only edited quotes are re-tokenized.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.store = Store(spark, store_dir, TABLES)

    def start_from(self, records: DataFrame) -> None:
        """Initialize the store with unedited records and their counts. No-op if initialized."""
        if self.store.next_version():
            return
        quotes = deduplicate_records(records, "author", "quote_text")
        initial_quotes = quotes.withColumn("is_deleted", F.lit(False))
        self.store.commit(
            quotes=self.store.read("quotes").unionByName(
                initial_quotes, allowMissingColumns=True
            ),
            counts=_compute_count_deltas(quotes.withColumn("sign", F.lit(1))),
            rejected_edits=self.rejected_edits(),
        )

    def apply(self, edits: DataFrame) -> None:
        """Apply a batch of puts and deletes. Any other edit kind goes to ``rejected_edits``."""
        is_valid_kind = F.coalesce(F.col("edit_kind").isin(PUT, DELETE), F.lit(False))
        with scratch_scope(self.store.spark):
            changes = materialize(self._effective(edits.filter(is_valid_kind)))
            additions = changes.select("author", "quote_text", F.lit(1).alias("sign"))
            retractions = changes.select("old.author", "old.quote_text", F.lit(-1))
            self.store.commit(
                quotes=changes.drop("old"),
                counts=_compute_count_deltas(additions.union(retractions)),
                rejected_edits=edits.filter(~is_valid_kind).distinct(),
            )

    def apply_backlog(self, edits: DataFrame, n_batches: int = 2) -> None:
        """Apply a backlog of edits in roughly equal batches, committing each separately."""
        bounds = edits.approxQuantile(
            "edit_id", [n / n_batches for n in range(1, n_batches)], 0.01
        )
        batch_index = sum(
            ((F.col("edit_id") > bound).cast("int") for bound in bounds), F.lit(0)
        )
        for i in range(len(bounds) + 1):
            self.apply(edits.filter(batch_index == i))

    def quotes(self) -> DataFrame:
        """Return the current ``(quote_id, author, quote_text)`` rows, excluding deleted quotes."""
        active_quotes = self.store.read("quotes").filter(~F.col("is_deleted"))
        return active_quotes.select("quote_id", "author", "quote_text")

    def counts(self) -> DataFrame:
        """Return ``(author, word, n)`` for the rows of :meth:`quotes` that have an author."""
        return self.store.read("counts")

    def rejected_edits(self) -> DataFrame:
        """Return the edits with an unknown kind, deduplicated but otherwise unchanged."""
        return self.store.read("rejected_edits")

    def _effective(self, edits: DataFrame) -> DataFrame:
        """Return the new row for each quote ``edits`` changes, with its previous row in ``old``."""
        newest_first = [F.desc("edited_at"), F.desc("edit_id")]
        is_put = F.col("edit_kind") == PUT
        latest_edits = top_per_group(edits, "quote_id", newest_first, 1, "rank").select(
            "quote_id",
            F.when(is_put, F.col("author")).alias("author"),
            F.when(is_put, F.col("quote_text")).alias("quote_text"),
            (~is_put).alias("is_deleted"),
            F.struct("edited_at", "edit_id").alias("last_edit"),
        )
        edited_ids = LookupTable(edits.select("quote_id").distinct(), "quote_id")
        stored_quotes = self.store.read("quotes", only=edited_ids)
        old_rows = stored_quotes.select(
            "quote_id", F.struct("author", "quote_text", "last_edit").alias("old")
        )
        is_newer = F.col("old.last_edit").isNull() | (
            F.col("last_edit") > F.col("old.last_edit")
        )
        return latest_edits.join(old_rows, "quote_id", "left").filter(is_newer)


def _compute_count_deltas(quote_changes: DataFrame) -> DataFrame:
    """Compute the net count deltas of added (``sign`` 1) and retracted (``sign`` -1) quotes."""
    occurrences = word_occurrences(select_as_quotes(quote_changes), "author", "sign")
    return (
        occurrences.groupBy("author", "word")
        .agg(F.sum("sign").alias("n"))
        .filter(F.col("n") != 0)
    )
