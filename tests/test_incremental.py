import gzip
import random
from collections import Counter
from datetime import date, datetime

from quotemill.definitions import load_sql_definition
from quotemill.incremental import daily_counts
from quotemill.incremental.edited_quotes import EditedQuoteStore
from quotemill.incremental.merged_counts import MergedCountStore
from quotemill.operators.counts import author_word_counts
from quotemill.operators.quotes import select_as_quotes
from quotemill.sources.tables import SCHEMAS, read_table
from quotemill.sources.text import read_lines
from tests.support import plain, samples
from tests.support.results import (
    assert_matches_sql,
    sort_rows,
    list_part_files,
    collect_sorted_rows,
    corrupt_files_without_value,
)


def test_files_are_merged_exactly_once(spark, tmp_path):
    saved_lines = [
        "Ann Lee\ttime : \t2",
        "Ann Lee\ttime : \t3",
        "Gone\tnever : \t0",
        "Torn\tli",
    ]
    saved_df = read_lines(spark, samples.write_lines(tmp_path / "saved", saved_lines))
    store = MergedCountStore(spark, str(tmp_path / "store"))
    store.start_from(saved_df)

    files = {
        "first": samples.EDGE_CASE_LINES,
        "second": samples.random_lines(50),
        "junk": ["no tab"],
    }
    for name, lines in files.items():
        input_dir = samples.write_lines(tmp_path / "inbox", lines, name)
        assert store.add_files(read_lines(spark, input_dir)) == 1
    assert store.add_files(read_lines(spark, input_dir)) == 0
    store.start_from(saved_df)

    initial = Counter({("Ann Lee", "time"): 5, ("Gone", "never"): 0})
    added = Counter(plain.occurrences(plain.quotes(sum(files.values(), []))))
    expected = [
        (*key, initial[key], initial[key] + added[key]) for key in {*initial, *added}
    ]
    assert collect_sorted_rows(store.counts()) == sort_rows(expected)
    assert collect_sorted_rows(store.applied_files()) == sort_rows(
        (name, len(ls)) for name, ls in files.items()
    )


def test_add_folder_reads_only_new_files(spark, tmp_path):
    store = MergedCountStore(spark, str(tmp_path / "store"))
    input_dir = tmp_path / "inbox"
    samples.write_files(input_dir, {"old.gz": gzip.compress(b"Ann\ttime\n")})
    assert store.add_folder(str(input_dir)) == 1

    new_files = dict.fromkeys(["a b", "c+d", "50%"], b"Ann\ttime\n")
    samples.write_files(
        input_dir, {"old.gz": b"made unreadable for the test", **new_files}
    )
    assert store.add_folder(str(input_dir), files_per_batch=2) == 3
    assert store.add_folder(str(input_dir)) == 0
    assert collect_sorted_rows(store.counts()) == [("Ann", "time", 0, 4)]


def test_applying_edits_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    store = EditedQuoteStore(spark, str(tmp_path))
    store.start_from(read_table(spark, odd_dir, "quote_records"))
    edits = samples.make_edit_rows()
    random.Random(1).shuffle(edits)
    for batch in (edits[:30], edits[30:70], edits[70:], edits[:30]):
        store.apply(spark.createDataFrame(batch, SCHEMAS["quote_edits"]))

    reference_sql = load_sql_definition("quotemill.incremental", "apply_quote_edits")
    assert_matches_sql(store.counts(), reference_sql, odd_dir)
    assert collect_sorted_rows(
        author_word_counts(select_as_quotes(store.quotes()))
    ) == collect_sorted_rows(store.counts())
    invalid_edits = {edit for edit in edits if edit[2] not in ("put", "delete")}
    assert collect_sorted_rows(store.rejected_edits()) == sort_rows(invalid_edits)


def test_backfill_rewrites_only_partitions_with_late_arriving_words(spark, tmp_path):
    day1, day2, day3 = (datetime(2024, 3, day, 12) for day in (1, 2, 3))
    undated_row = (5, "Ann", "undated", None, day1)
    rows = [
        (1, "Ann", "time tide", day1, day2),
        (2, "Ann", "time flies", day1, day3),
        (3, "Ann", "calm", day2, day2),
        (4, "Ann", "no", day2, datetime(2024, 4, 1)),
        undated_row,
    ]
    records_df = spark.createDataFrame(rows * 2, SCHEMAS["quote_records"])
    table_dir = tmp_path / "table"
    undated_dir = str(tmp_path / "undated")
    daily_counts.build_daily_counts(records_df, str(table_dir), undated_dir)
    assert collect_sorted_rows(spark.read.parquet(undated_dir)) == [undated_row]
    assert daily_counts.read_daily_counts(spark, str(table_dir)).count() == 3
    original_files = list_part_files(table_dir / "posted_day=2024-03-02")

    assert daily_counts.backfill_daily_counts(records_df, str(table_dir)) == 1
    assert daily_counts.backfill_daily_counts(records_df, str(table_dir)) == 0
    assert list_part_files(table_dir / "posted_day=2024-03-02") == original_files
    assert collect_sorted_rows(
        daily_counts.read_daily_counts(spark, str(table_dir))
    ) == [
        (date(2024, 3, 1), "flies", 1, 1),
        (date(2024, 3, 1), "tide", 1, 0),
        (date(2024, 3, 1), "time", 2, 1),
        (date(2024, 3, 2), "calm", 1, 0),
    ]


def test_small_edit_batch_reads_only_affected_buckets(spark, tmp_path):
    records = [
        (n, "Ann", "time", samples.START_TIME, samples.START_TIME) for n in range(40)
    ]
    store = EditedQuoteStore(spark, str(tmp_path))
    store.start_from(spark.createDataFrame(records, SCHEMAS["quote_records"]))
    assert corrupt_files_without_value(tmp_path / "quotes", "quote_id", 7) > 10
    edit = (1, 7, "put", "Ann", "tide", samples.START_TIME)
    store.apply(spark.createDataFrame([edit], SCHEMAS["quote_edits"]))
    assert collect_sorted_rows(store.counts()) == [
        ("Ann", "tide", 1),
        ("Ann", "time", 39),
    ]
