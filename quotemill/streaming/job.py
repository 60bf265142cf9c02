"""Base classes for streaming jobs, providing exactly-once commits and record deduplication."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill import filesystem
from quotemill.operators.quotes import select_as_quotes
from quotemill.session import STATE_SETTINGS, is_explicitly_set, overridden
from quotemill.sinks.store import Store, Table
from quotemill.workspace import scratch_scope


class StreamJob(ABC):
    """A streaming job that writes to the tables of a :class:`~quotemill.sinks.store.Store`.

    Micro-batch *n* is committed as version *n* of the store. Commits are idempotent: a batch
    replayed after a restart is skipped if its version exists, so every row counts exactly once.
    The checkpoint is stored in the same ``folder``, as it and the tables are only usable together.
    """

    tables: ClassVar[dict[str, Table]]
    output_mode: ClassVar[str] = "update"

    def __init__(self, spark: SparkSession, folder: str):
        self.store = Store(spark, folder, self.tables)

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        """Return the changes to each table for one micro-batch of :meth:`transform` output."""
        return dict.fromkeys(self.tables, batch)

    def result(self) -> DataFrame:
        """Read the job's main table (the first in ``tables``) as of the last committed batch."""
        return self.store.read(next(iter(self.tables)))

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``.

        State is stored in RocksDB, unless the session configures another state store provider.
        """
        checkpoint = f"{self.store.folder}/_checkpoint"
        if self.store.next_version() and not filesystem.exists(
            self.store.spark, checkpoint
        ):
            raise RuntimeError(
                f"{self.store.folder} holds tables but no checkpoint to resume from"
            )
        writer = self.transform(stream).writeStream.outputMode(self.output_mode)
        if trigger:
            writer = writer.trigger(**trigger)
        writer = writer.option("checkpointLocation", checkpoint).foreachBatch(
            self._commit
        )
        spark = stream.sparkSession
        defaults = {
            name: value
            for name, value in STATE_SETTINGS.items()
            if not is_explicitly_set(spark, name)
        }
        with overridden(spark, defaults):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all currently available input, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        expected_batch_id = self.store.next_version()
        if batch_id == expected_batch_id:
            with scratch_scope(self.store.spark):
                self.store.commit(**self.changes(batch))
        elif batch_id == expected_batch_id - 1:
            # This batch is already committed, but must still run to update the state store.
            batch.write.format("noop").mode("overwrite").save()
        else:
            raise RuntimeError(
                f"the checkpoint in {self.store.folder} is at batch {batch_id}, "
                f"but its tables expect batch {expected_batch_id}"
            )


class RecordStreamJob(StreamJob):
    """A streaming job that deduplicates records with an author by ``quote_id``.

    Duplicates can arrive arbitrarily late, so there is no watermark. The state holds only the
    timestamp of the batch in which each ``quote_id`` was first seen. Each batch contains its
    records plus a marker row per new ID, and is then filtered to the records with a marker. Both
    steps use partial aggregation before the shuffle, so a hot key cannot overload a single task.
    """

    columns: ClassVar[tuple[str, ...]]

    @abstractmethod
    def add(self, quotes: DataFrame) -> dict[str, DataFrame]:
        """Return each table's changes for new quotes, given as ``quote_id`` and ``columns``."""

    def transform(self, stream: DataFrame) -> DataFrame:
        records = select_as_quotes(stream).select(
            "quote_id", F.struct(*self.columns).alias("record")
        )
        batch_time = F.current_timestamp()
        read_times = records.select("quote_id", batch_time.alias("read_at"))
        first_seen = read_times.groupBy("quote_id").agg(
            F.min("read_at").alias("first_read")
        )
        new_ids = first_seen.filter(F.col("first_read") == batch_time).select(
            "quote_id"
        )
        return records.unionByName(new_ids, allowMissingColumns=True)

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        deduplicated = batch.groupBy("quote_id").agg(
            F.first("record", ignorenulls=True).alias("record"),
            F.bool_or(F.col("record").isNull()).alias("is_new"),
        )
        return self.add(deduplicated.filter("is_new").select("quote_id", "record.*"))
