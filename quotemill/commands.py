"""CLI command implementations. Each takes a SparkSession followed by its arguments and options."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotemill.analytics import search, sketches
from quotemill.catalog import QUERIES
from quotemill.filesystem import escape_glob, require_disjoint_paths
from quotemill.incremental import daily_counts
from quotemill.incremental.edited_quotes import EditedQuoteStore
from quotemill.incremental.merged_counts import MergedCountStore
from quotemill.models.attribution import write_holdout_report
from quotemill.operators import counts
from quotemill.operators.profiles import build_nested_profiles
from quotemill.operators.quotes import select_as_quotes, parse_quotes
from quotemill.plans import loading, reports
from quotemill.plans.all_reports import all_reports_job
from quotemill.plans.comparison import diff_reports
from quotemill.plans.phased_profiles import phased_profile_job
from quotemill.sources.reports import read_profile_counts
from quotemill.sources.tables import read_table_stream
from quotemill.sources.text import read_lines, read_lines_stream
from quotemill.streaming import lines, records

TABLE_COUNTS = {
    "quotes": counts.quote_counts,
    "words": counts.word_counts,
    "author-words": counts.author_word_counts,
    "profiles": lambda quotes: build_nested_profiles(counts.author_word_counts(quotes)),
}

# Stream name -> (job class, table whose schema the Parquet input uses, or None for text input).
STREAMS = {
    "quote-counts": (lines.QuoteCountStream, None),
    "word-counts": (lines.WordCountStream, None),
    "ingest": (lines.IngestStream, None),
    "ingest-table": (lines.IngestStream, "quote_lines"),
    "new-words": (lines.NewWordStream, "quote_lines"),
    "profiles": (records.AuthorProfileStream, "quote_records"),
    "daily-word-counts": (records.DailyWordCountStream, "quote_records"),
    "trending-authors": (records.TrendingAuthorStream, "quote_records"),
}


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(escape_glob(path))


def all_reports(
    spark: SparkSession, input_dir: str, output_root: str, *, single_file: bool = False
) -> None:
    """Write all five text outputs and reconcile their totals."""
    all_reports_job(spark, input_dir, output_root, single_file=single_file).show()


def compare_reports(
    spark: SparkSession, old_dir: str, new_dir: str, *, profiles: bool = False
) -> int:
    """Compare two reports, show a sample of the differences and exit with 1 if there are any."""
    differences = diff_reports(spark, old_dir, new_dir, profiles=profiles)
    if differences.isEmpty():
        return 0
    differences.show(truncate=100)
    return 1


def ingest(
    spark: SparkSession, input_dir: str, table_dir: str, quarantine_dir: str
) -> None:
    """Ingest an input directory into a Parquet table of quotes, quarantining invalid lines."""
    require_disjoint_paths(spark, input_dir, table_dir, quarantine_dir)
    loading.ingest_lines(read_lines(spark, input_dir), table_dir, quarantine_dir)


def load_words(
    spark: SparkSession, saved_dir: str, table_dir: str, quarantine_dir: str
) -> None:
    """Load saved word occurrences into a Parquet table, quarantining malformed lines."""
    require_disjoint_paths(spark, saved_dir, table_dir, quarantine_dir)
    loading.load_word_lines(read_lines(spark, saved_dir), table_dir, quarantine_dir)


def load_counts(
    spark: SparkSession, saved_dir: str, table_dir: str, quarantine_dir: str
) -> None:
    """Load saved counts into a Parquet table, quarantining malformed lines."""
    require_disjoint_paths(spark, saved_dir, table_dir, quarantine_dir)
    loading.load_count_lines(read_lines(spark, saved_dir), table_dir, quarantine_dir)


def load_profiles(spark: SparkSession, report_dir: str, table_dir: str) -> None:
    """Load a profile report with full author names into a Parquet table of counts."""
    require_disjoint_paths(spark, report_dir, table_dir)
    read_profile_counts(spark, report_dir).write.parquet(table_dir, mode="overwrite")


def export(
    spark: SparkSession, table_dir: str, output_dir: str, quarantine_dir: str
) -> None:
    """Export a Parquet table of quotes as input lines for the text reports."""
    require_disjoint_paths(spark, table_dir, output_dir, quarantine_dir)
    loading.export_quotes(_read_parquet(spark, table_dir), output_dir, quarantine_dir)


def count_table(
    spark: SparkSession,
    count: str,
    table_dir: str,
    output_dir: str,
    *,
    author_column: str = "author",
    text_column: str = "quote_text",
) -> None:
    """Compute counts for any Parquet table with key and text columns, and write them as Parquet."""
    require_disjoint_paths(spark, table_dir, output_dir)
    quotes = select_as_quotes(
        _read_parquet(spark, table_dir), author_column, text_column
    )
    TABLE_COUNTS[count](quotes).write.parquet(output_dir, mode="overwrite")


def build_index(spark: SparkSession, lines_dir: str, index_dir: str) -> None:
    """Build a positional word index from a Parquet table of numbered input lines."""
    require_disjoint_paths(spark, lines_dir, index_dir)
    search.write_position_index(
        parse_quotes(_read_parquet(spark, lines_dir)), index_dir
    )


def find_word(
    spark: SparkSession, index_dir: str, word: str, *, rows: int = 20
) -> None:
    """Look up a word in an index and show the first lines that contain it."""
    search.read_position_index(spark, index_dir, word.lower()).orderBy("line_id").show(
        rows, 60
    )


def summarize_days(
    spark: SparkSession, lines_dir: str, summary_dir: str, *, append: bool = False
) -> None:
    """Write a compact summary per ingestion date for a Parquet table of input lines."""
    require_disjoint_paths(spark, lines_dir, summary_dir)
    quotes = parse_quotes(_read_parquet(spark, lines_dir))
    sketches.write_daily_summaries(
        quotes, summary_dir, "append" if append else "overwrite"
    )


def rolling_vocabulary(
    spark: SparkSession, summary_dir: str, output_dir: str, *, days: int = 30
) -> None:
    """Estimate distinct words and authors per rolling window from the daily summaries."""
    require_disjoint_paths(spark, summary_dir, output_dir)
    estimates = sketches.rolling_vocabulary(spark, summary_dir, days)
    estimates.write.parquet(output_dir, mode="overwrite")


def evaluate_attribution(spark: SparkSession, lines_dir: str, report_dir: str) -> None:
    """Report author attribution accuracy, holding out every fifth line of a Parquet table."""
    require_disjoint_paths(spark, lines_dir, report_dir)
    print(
        write_holdout_report(parse_quotes(_read_parquet(spark, lines_dir)), report_dir)
    )


def run_query(
    spark: SparkSession, query: str, data_dir: str, *, output: str | None = None
) -> None:
    """Run a named query on a dataset and write the result as Parquet or show its first rows."""
    if output:
        require_disjoint_paths(spark, data_dir, output)
        QUERIES[query](spark, data_dir).write.parquet(output, mode="overwrite")
    else:
        QUERIES[query](spark, data_dir).show(truncate=60)


def merge_counts(
    spark: SparkSession, input_dir: str, store_dir: str, *, saved_dir: str | None = None
) -> None:
    """Merge new files from an input directory into the stored counts per author and word."""
    store = MergedCountStore(spark, store_dir)
    if saved_dir:
        store.start_from(read_lines(spark, saved_dir))
    store.add_folder(input_dir)


def apply_edits(
    spark: SparkSession,
    edits_dir: str,
    store_dir: str,
    *,
    records_dir: str | None = None,
) -> None:
    """Apply a Parquet table of edits to stored quotes and their counts."""
    store = EditedQuoteStore(spark, store_dir)
    if records_dir:
        store.start_from(_read_parquet(spark, records_dir))
    store.apply(_read_parquet(spark, edits_dir))


def build_daily(
    spark: SparkSession, records_dir: str, table_dir: str, undated_dir: str
) -> None:
    """Write word counts per posting day for the on-time records in a Parquet table."""
    require_disjoint_paths(spark, records_dir, table_dir, undated_dir)
    daily_counts.build_daily_counts(
        _read_parquet(spark, records_dir), table_dir, undated_dir
    )


def backfill_daily(spark: SparkSession, records_dir: str, table_dir: str) -> None:
    """Overwrite the daily word count partitions affected by late-arriving records."""
    daily_counts.backfill_daily_counts(_read_parquet(spark, records_dir), table_dir)


def watch(
    spark: SparkSession,
    stream: str,
    input_dir: str,
    store_dir: str,
    *,
    every: str | None = None,
    batch_bytes: int = 64 << 30,
) -> None:
    """Run a streaming job on the available files, then stop or keep polling at an interval."""
    job_class, table_name = STREAMS[stream]
    if table_name:
        source = read_table_stream(
            spark, input_dir, table_name, maxBytesPerTrigger=batch_bytes
        )
    else:
        source = read_lines_stream(spark, input_dir, maxBytesPerTrigger=batch_bytes)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    job_class(spark, store_dir).start(source, **trigger).awaitTermination()


COMMANDS: dict[str, Callable[..., int | None]] = {
    "quote-counts": reports.quote_count_job,
    "word-counts": reports.word_count_job,
    "author-words": reports.author_words_job,
    "author-word-counts": reports.author_word_count_job,
    "profiles": reports.profile_job,
    "phased-profiles": phased_profile_job,
    "resume-from-words": reports.resume_from_word_lines,
    "resume-from-counts": reports.resume_from_count_lines,
    "all-reports": all_reports,
    "compare-reports": compare_reports,
    "ingest": ingest,
    "load-words": load_words,
    "load-counts": load_counts,
    "load-profiles": load_profiles,
    "export": export,
    "count-table": count_table,
    "build-index": build_index,
    "find-word": find_word,
    "summarize-days": summarize_days,
    "rolling-vocabulary": rolling_vocabulary,
    "evaluate-attribution": evaluate_attribution,
    "query": run_query,
    "merge-counts": merge_counts,
    "apply-edits": apply_edits,
    "build-daily": build_daily,
    "backfill-daily": backfill_daily,
    "watch": watch,
}
