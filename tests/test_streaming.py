"""Run each stream over three batches, injecting failures before and after the commit marker write.

The last batch's file modification time is set back one year to simulate a backfill.
"""

import os
import time
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from quotemill import filesystem, workspace
from quotemill.sources.tables import read_table_stream
from quotemill.sources.text import read_lines_stream
from quotemill.streaming import lines, records
from tests.support import plain, samples
from tests.support.results import (
    sort_rows,
    collect_sorted_rows,
    corrupt_files_without_value,
)

LINES = samples.EDGE_CASE_LINES + samples.random_lines(100)
LINE_ROWS = samples.make_line_rows(LINES)
RECORDS = samples.make_record_rows()
RECORDS_WITH_AUTHOR = {record for record in RECORDS if record[1] is not None}


def run_with_commit_failure(job, stream, *, after_marker):
    write_marker = filesystem.write_marker

    def failing_write_marker(*args):
        if after_marker:
            write_marker(*args)
        raise OSError("made to fail")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(filesystem, "write_marker", failing_write_marker)
        with pytest.raises(StreamingQueryException, match="made to fail"):
            job.catch_up(stream)


@pytest.fixture
def run(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_job(job_class, data, table=None):
        stream = (
            read_table_stream(spark, str(input_dir), table)
            if table
            else read_lines_stream(spark, str(input_dir))
        )
        for batch_id in range(3):
            if table:
                samples.write_table(
                    input_dir / f"{batch_id}.parquet", table, data[batch_id::3]
                )
            else:
                samples.write_lines(input_dir, data[batch_id::3], f"{batch_id}.txt")
            for backfill_file in input_dir.glob("2.*"):
                os.utime(
                    backfill_file,
                    (time.time() - timedelta(days=365).total_seconds(),) * 2,
                )
            job = job_class(spark, str(tmp_path / "store"))
            if batch_id < 2:
                run_with_commit_failure(job, stream, after_marker=batch_id == 1)
            job.catch_up(stream)
        assert job.store.next_version() == 3
        return job

    return run_job


def test_quote_counts(run):
    expected = Counter(author for author, _ in plain.quotes(LINES))
    assert collect_sorted_rows(
        run(lines.QuoteCountStream, LINES).result()
    ) == sort_rows(expected.items())


def test_word_counts(run):
    expected = Counter(word for _, word in plain.occurrences(plain.quotes(LINES)))
    assert collect_sorted_rows(run(lines.WordCountStream, LINES).result()) == sort_rows(
        expected.items()
    )


def test_new_words(run):
    expected = {}
    for line_id, *_, landed_at, line in sorted(
        LINE_ROWS, key=lambda row: (row[4], row[0])
    ):
        for author, word in plain.occurrences(plain.quotes([line])):
            expected.setdefault(word, (word, landed_at.date(), line_id, author))
    job = run(lines.NewWordStream, LINE_ROWS, "quote_lines")
    assert collect_sorted_rows(job.result()) == sort_rows(expected.values())


def test_known_words_are_not_stored_again(spark, run):
    rows_in_arrival_order = samples.make_line_rows(
        ["Ann\ttime", "Bo\ttime flies", "Cy\ttime flies"]
    )
    job = run(lines.NewWordStream, rows_in_arrival_order, "quote_lines")
    all_versions_df = spark.read.parquet(f"{job.store.folder}/register/*")
    assert collect_sorted_rows(all_versions_df.select("word", "first_author")) == [
        ("flies", "Bo"),
        ("time", "Ann"),
    ]


def test_ingest(run):
    job = run(lines.IngestStream, LINE_ROWS, "quote_lines")
    accepted = [
        (*row[:-1], *parts) for row in LINE_ROWS if (parts := plain.split_line(row[-1]))
    ]
    rejected = [row for row in LINE_ROWS if not plain.split_line(row[-1])]
    assert collect_sorted_rows(job.result()) == sort_rows(accepted)
    assert collect_sorted_rows(
        job.store.read("quarantine").drop("verdict")
    ) == sort_rows(rejected)
    assert sum(row.n_lines for row in job.summary().collect()) == len(LINES)


def test_ingest_text_files(run):
    job = run(lines.IngestStream, ["Ann\ttime", "X\ttide", "no tab"])
    accepted_df = job.result().select("file_name", "author", "quote_text")
    assert collect_sorted_rows(accepted_df) == [("0.txt", "Ann", "time")]
    verdicts = ("no_tab", "ok", "short_author")
    assert collect_sorted_rows(job.summary()) == [
        (None, verdict, 1, 1) for verdict in verdicts
    ]


def test_batches_clean_up_intermediate_results(run, tmp_path, monkeypatch):
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(shared_dir))
    run(records.DailyWordCountStream, RECORDS[:6], "quote_records")
    assert list(shared_dir.iterdir()) == []


def test_author_profiles(run):
    vocabularies = plain.vocabularies(record[1:3] for record in RECORDS_WITH_AUTHOR)
    expected = []
    for author, word_counts in vocabularies.items():
        profile = ", ".join(
            f"{word} : \t{n}" for word, n in sorted(word_counts.items())
        )
        expected.append((author, word_counts.total(), len(word_counts), profile))
    job = run(records.AuthorProfileStream, RECORDS, "quote_records")
    assert collect_sorted_rows(job.result()) == sort_rows(expected)


def test_daily_word_counts(run):
    on_time_records = {
        r
        for r in RECORDS_WITH_AUTHOR
        if r[3] is not None and r[4] - r[3] <= timedelta(hours=24)
    }
    expected = Counter(
        (r[3].date(), word) for r in on_time_records for word in plain.words(r[2])
    )
    job = run(records.DailyWordCountStream, RECORDS, "quote_records")
    assert collect_sorted_rows(job.result()) == sort_rows(
        (*key, n) for key, n in expected.items()
    )
    assert collect_sorted_rows(job.store.read("set_aside")) == sort_rows(
        RECORDS_WITH_AUTHOR - on_time_records
    )


def test_trending_authors(run):
    windows = defaultdict(Counter)
    for _, author, _, _, received_at in RECORDS_WITH_AUTHOR:
        for day_offset in range(7):
            windows[received_at.date() + timedelta(day_offset)][author] += 1
    expected = [
        (last_day, author, rank, quote_counts[author])
        for last_day, quote_counts in windows.items()
        for rank, author in enumerate(
            sorted(quote_counts, key=lambda a: (-quote_counts[a], a))[:10], 1
        )
    ]
    assert max(map(len, windows.values())) > 10
    job = run(records.TrendingAuthorStream, RECORDS, "quote_records")
    assert collect_sorted_rows(job.result()) == sort_rows(expected)


def test_running_stream_picks_up_new_files(spark, tmp_path):
    input_dir = samples.write_lines(tmp_path / "inbox", ["Ann\tfirst"], "1.txt")
    samples.write_lines(
        tmp_path / "inbox", ["no log of a stream"], "_spark_metadata/notes"
    )
    job = lines.QuoteCountStream(spark, str(tmp_path / "store"))
    query = job.start(read_lines_stream(spark, input_dir))
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(job.result()) == [("Ann", 1)]
        samples.write_lines(tmp_path / "inbox", ["Ann\tsecond"], "_uploading")
        (tmp_path / "inbox" / "_uploading").rename(tmp_path / "inbox" / "2.txt")
        query.processAllAvailable()
        assert collect_sorted_rows(job.result()) == [("Ann", 2)]
    finally:
        query.stop()


def test_deduplication_uses_rocksdb_state_and_jvm_partial_aggregation(
    spark, tmp_path, capsys
):
    (tmp_path / "inbox").mkdir()
    samples.write_table(tmp_path / "inbox" / "1.parquet", "quote_records", RECORDS)
    job = records.DailyWordCountStream(spark, str(tmp_path / "store"))
    query = job.start(
        read_table_stream(spark, f"{tmp_path}/inbox", "quote_records"),
        availableNow=True,
    )
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "partial_min" in plan and "Arrow" not in plan and "Python" not in plan
    (state,) = query.lastProgress.stateOperators
    assert "rocksdbPutCount" in state.customMetrics and state.numRowsTotal == len(
        RECORDS_WITH_AUTHOR
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_single_author_batch_prunes_other_buckets(spark, tmp_path):
    def process_batch(file_name, *quotes):
        (tmp_path / "inbox").mkdir(exist_ok=True)
        rows = [(*quote, samples.START_TIME, samples.START_TIME) for quote in quotes]
        samples.write_table(tmp_path / "inbox" / file_name, "quote_records", rows)
        job.catch_up(read_table_stream(spark, str(tmp_path / "inbox"), "quote_records"))

    job = records.AuthorProfileStream(spark, str(tmp_path / "store"))
    process_batch("1.parquet", *((n, f"Writer {n}", "time") for n in range(20)))
    assert (
        corrupt_files_without_value(tmp_path / "store" / "counts", "author", "Writer 7")
        > 5
    )
    process_batch("2.parquet", (99, "Writer 7", "time"))
    assert ("Writer 7", 2, 1, "time : \t2") in collect_sorted_rows(job.result())


def test_existing_tables_without_checkpoint_are_rejected(spark, tmp_path):
    job = lines.QuoteCountStream(spark, str(tmp_path / "store"))
    job.store.commit(
        counts=spark.createDataFrame([("Ann", 1)], "author STRING, n BIGINT")
    )
    input_dir = samples.write_lines(tmp_path / "inbox", ["Ann\tfirst"])
    with pytest.raises(RuntimeError, match="checkpoint"):
        job.catch_up(read_lines_stream(spark, input_dir))
