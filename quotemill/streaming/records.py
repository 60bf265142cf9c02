"""Streaming jobs that process typed records with at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.incremental.daily_counts import is_late, posted_day
from quotemill.operators import counts
from quotemill.operators.joins import LookupTable
from quotemill.operators.profiles import build_text_profiles
from quotemill.operators.ranking import top_per_group
from quotemill.sinks.store import SummedTable, Table, UpsertedTable
from quotemill.sources.tables import SCHEMAS
from quotemill.streaming.job import RecordStreamJob
from quotemill.workspace import materialize


class AuthorProfileStream(RecordStreamJob):
    """Maintain a vocabulary profile per author.

    Each micro-batch increments the author-word counts and rebuilds the affected profiles.
    """

    tables = {
        "profiles": UpsertedTable(
            "author STRING, n_words BIGINT, n_distinct BIGINT, profile STRING",
            ("author",),
        ),
        "counts": SummedTable(
            "author STRING, word STRING, n BIGINT",
            ("author", "word"),
            bucket_by="author",
        ),
    }
    columns = ("author", "quote_text")

    def add(self, quotes_df: DataFrame) -> dict[str, DataFrame]:
        delta_df = materialize(counts.author_word_counts(quotes_df))
        affected_authors = LookupTable(
            counts.count_by(delta_df, "author"), "author", weight="n"
        )
        existing_df = self.store.read("counts", only=affected_authors)
        updated_df = counts.sum_by(existing_df.union(delta_df), "author", "word")
        return {"profiles": build_text_profiles(updated_df), "counts": delta_df}


class DailyWordCountStream(RecordStreamJob):
    """Count words per posting day, routing late and undated quotes to the ``set_aside`` table.

    Lateness is determined from each record's ``posted_at`` and ``received_at`` rather than from a
    watermark, so the result does not depend on arrival order.
    """

    tables = {
        "counts": SummedTable(
            "posted_day DATE, word STRING, n BIGINT", ("posted_day", "word")
        ),
        "set_aside": Table(SCHEMAS["quote_records"]),
    }
    columns = ("author", "quote_text", "posted_at", "received_at")

    def add(self, quotes_df: DataFrame) -> dict[str, DataFrame]:
        quotes_df = materialize(quotes_df)
        is_on_time = F.coalesce(~is_late(), F.lit(False))
        on_time_df = quotes_df.filter(is_on_time).select(posted_day(), "quote_text")
        daily_df = counts.word_counts(on_time_df, "posted_day").sortWithinPartitions(
            "posted_day"
        )
        return {"counts": daily_df, "set_aside": quotes_df.filter(~is_on_time)}


class TrendingAuthorStream(RecordStreamJob):
    """Track the ``k`` most quoted authors per sliding window of ``days`` days on ``received_at``.

    Counts never decrease, so a window's new top ``k`` is a subset of its previous top ``k`` and
    the authors whose count just changed. Each micro-batch reads only the affected windows and
    ranks only those candidates.
    """

    tables = {
        "leaders": UpsertedTable(
            "last_day DATE, leaders ARRAY<STRUCT<author: STRING, author_rank: INT, n: BIGINT>>",
            ("last_day",),
        ),
        "counts": SummedTable(
            "last_day DATE, author STRING, n BIGINT",
            ("last_day", "author"),
            bucket_by="last_day",
        ),
    }
    columns = ("author", "received_at")

    def __init__(self, spark: SparkSession, folder: str, days: int = 7, k: int = 10):
        super().__init__(spark, folder)
        self.days = days
        self.k = k

    def add(self, quotes_df: DataFrame) -> dict[str, DataFrame]:
        received_date = F.to_date("received_at")
        window_ends = F.array(
            *(F.date_add(received_date, offset) for offset in range(self.days))
        )
        windows_df = quotes_df.select(
            F.explode(window_ends).alias("last_day"), "author"
        )
        delta_df = materialize(counts.count_by(windows_df, "last_day", "author"))
        affected_windows = LookupTable(
            counts.count_by(delta_df, "last_day"), "last_day", weight="n"
        )

        stored_df = self.store.read("counts", only=affected_windows)
        existing_df = stored_df.join(delta_df, ["last_day", "author"], "semi")
        updated_df = counts.sum_by(existing_df.union(delta_df), "last_day", "author")
        prev_top_df = affected_windows.join(self.result(), "semi").select(
            "last_day", "author", "n"
        )
        grouped_candidates = prev_top_df.union(updated_df).groupBy("last_day", "author")
        order_by = [F.desc("n"), "author"]
        ranked_df = top_per_group(
            grouped_candidates.agg(F.max("n").alias("n")),
            "last_day",
            order_by,
            self.k,
            "author_rank",
        )
        leaders = F.collect_list(F.struct("author", "author_rank", "n")).alias(
            "leaders"
        )
        return {
            "leaders": ranked_df.groupBy("last_day").agg(leaders),
            "counts": delta_df,
        }

    def result(self) -> DataFrame:
        """Return the top authors per window as ``(last_day, author, author_rank, n)``."""
        return super().result().select("last_day", F.inline("leaders"))
