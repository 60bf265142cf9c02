import re
from collections import Counter

import pytest

from quotemill.plans import reports
from quotemill.plans.all_reports import (
    TotalsMismatchError,
    all_reports_job,
    reconcile_reports,
)
from quotemill.plans.comparison import diff_reports
from quotemill.sinks.text import sort_for_output
from quotemill.sources import reports as written
from tests.support import plain, samples
from tests.support.fixtures import settings
from tests.support.results import (
    sort_rows,
    list_part_files,
    make_quotes_df,
    collect_sorted_rows,
    read_output_lines,
)

LINES = samples.EDGE_CASE_LINES + samples.random_lines(200)
EXPECTED_REPORTS = plain.reports(LINES)

SORTED_JOBS = {
    "quote_counts": reports.quote_count_job,
    "word_counts": reports.word_count_job,
    "author_word_counts": reports.author_word_count_job,
    "profiles": reports.profile_job,
}

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def input_dir(tmp_path):
    return samples.write_lines(tmp_path / "input", LINES)


@pytest.fixture
def output_dir(tmp_path):
    return samples.write_lines(
        tmp_path / "output", ["left by an earlier run"], "part-99999"
    )


def assert_occurrences_written(report_dir):
    lines = read_output_lines(report_dir)
    authors = [line.rpartition("\t")[0] for line in lines]
    assert authors == sorted(authors)
    assert sorted(lines) == sorted(EXPECTED_REPORTS["author_words"])


def test_report_formats_match_byte_for_byte(spark, tmp_path):
    lines = [
        "Bo Chen\t Less is more, more or less.",
        "Ann Lee\t More!",
        "Bo Chen\t No.",
    ]
    source_dir = samples.write_lines(tmp_path / "input", lines)
    all_reports_job(spark, source_dir, str(tmp_path), single_file=True)
    expected = {
        "quote_counts": b"Ann Lee\t : 1\nBo Chen\t : 2\n",
        "word_counts": b"less\t : 2\nmore\t : 3\n",
        "author_word_counts": b"Ann Lee\tmore : \t1\nBo Chen\tless : \t2\nBo Chen\tmore : \t2\n",
        "profiles": b"Ann Lee=>\tmore : \t1\nBo Chen=>\tless : \t2, more : \t2\n",
    }
    for name, content in expected.items():
        assert [file.read_bytes() for file in list_part_files(tmp_path / name)] == [
            content
        ]


@pytest.mark.parametrize("single_file", [False, True])
@pytest.mark.parametrize("name", SORTED_JOBS)
def test_report_is_sorted_and_overwrites_existing_output(
    spark, input_dir, output_dir, name, single_file
):
    SORTED_JOBS[name](spark, input_dir, output_dir, single_file=single_file)
    assert read_output_lines(output_dir) == EXPECTED_REPORTS[name]
    assert (len(list_part_files(output_dir)) == 1) == single_file


@pytest.mark.parametrize("single_file", [False, True])
def test_occurrences_are_grouped_by_author(spark, input_dir, output_dir, single_file):
    reports.author_words_job(spark, input_dir, output_dir, single_file=single_file)
    assert_occurrences_written(output_dir)


def test_duplicate_lines_are_spread_across_part_files(spark, output_dir):
    reports.write_author_words(
        make_quotes_df(spark, [("Echo", "same again")] * 400), output_dir
    )
    assert Counter(read_output_lines(output_dir)) == {
        "Echo\tsame": 400,
        "Echo\tagain": 400,
    }
    assert sum(file.stat().st_size > 0 for file in list_part_files(output_dir)) > 1


def test_output_partitions_are_capped_so_part_files_sort_by_name(spark, capsys):
    with settings(spark, {"spark.sql.shuffle.partitions": "250000"}):
        sort_for_output(make_quotes_df(spark, [("Ann", "time")]), "author").explain()
    assert re.search(r"rangepartitioning\(.*, 100000\)", capsys.readouterr().out)


def test_occurrences_are_written_when_words_dir_is_set(
    spark, input_dir, output_dir, tmp_path
):
    reports.author_word_count_job(
        spark, input_dir, output_dir, words_dir=str(tmp_path / "words")
    )
    assert_occurrences_written(tmp_path / "words")
    assert read_output_lines(output_dir) == EXPECTED_REPORTS["author_word_counts"]


def test_legacy_labels_merge_authors_leak_into_entries_and_drop_rows(
    spark, tmp_path, output_dir
):
    lines = ["Ann Lee\ttime tide", "Ann Leo\ttime", "Tab\tBed\tlast", "Q\tR\thidden"]
    reports.profile_job(
        spark, samples.write_lines(tmp_path / "in", lines), output_dir, legacy=True
    )
    assert read_output_lines(output_dir) == [
        "Ann Le=>\ttide : \t1, time : \t1, time : \t1",
        "Ta=>\tBed\tlast : \t1",
    ]


def test_profile_report_round_trips_to_word_counts(spark, input_dir, output_dir):
    reports.profile_job(spark, input_dir, output_dir)
    counts = Counter(plain.occurrences(plain.quotes(LINES)))
    expected = sort_rows((*pair, n) for pair, n in counts.items())
    assert (
        collect_sorted_rows(written.read_profile_counts(spark, output_dir)) == expected
    )


def test_leading_bom_in_author_name_is_preserved(spark, output_dir):
    author = f"{samples.BOM}Marked"
    reports.write_totals(
        spark.createDataFrame([(author, 1)], ["author", "n"]), output_dir
    )
    assert collect_sorted_rows(
        written.read_quote_counts(spark, output_dir).drop("report_line")
    ) == [(author, 1)]


@pytest.mark.parametrize("output", ["input", "input/inside", "."])
def test_rejects_output_path_overlapping_input(spark, input_dir, tmp_path, output):
    with pytest.raises(ValueError, match="overlap"):
        reports.word_count_job(spark, input_dir, str(tmp_path / output))
    assert (tmp_path / "input" / "lines.txt").exists()


def test_resume_from_word_lines_counts_malformed_lines(spark, tmp_path, output_dir):
    saved_dir = samples.write_lines(tmp_path / "saved", samples.MALFORMED_WORD_LINES)
    reports.resume_from_word_lines(spark, saved_dir, output_dir)
    assert read_output_lines(output_dir) == plain.line_count_report(
        samples.MALFORMED_WORD_LINES
    )


@pytest.mark.parametrize("legacy", [False, True])
def test_resume_from_count_lines(spark, tmp_path, output_dir, legacy):
    saved_dir = samples.write_lines(tmp_path / "saved", samples.MALFORMED_COUNT_LINES)
    reports.resume_from_count_lines(spark, saved_dir, output_dir, legacy=legacy)
    assert read_output_lines(output_dir) == plain.profile_report(
        samples.MALFORMED_COUNT_LINES, legacy
    )


def test_saved_runs_are_written_to_separate_partitions(spark, tmp_path):
    runs = {1: samples.MALFORMED_COUNT_LINES, 2: EXPECTED_REPORTS["author_word_counts"]}
    for run_id, lines in runs.items():
        samples.write_lines(tmp_path / "saved" / f"run_id={run_id}", lines)
    samples.write_lines(tmp_path / "out" / "run_id=9" / "legacy=true", ["stale"])
    reports.finish_saved_runs(spark, str(tmp_path / "saved"), str(tmp_path / "out"))
    assert not (tmp_path / "out" / "run_id=9").exists()
    for run_id, lines in runs.items():
        for legacy in (False, True):
            partition_dir = (
                tmp_path / "out" / f"run_id={run_id}" / f"legacy={str(legacy).lower()}"
            )
            assert read_output_lines(partition_dir) == plain.profile_report(
                lines, legacy
            )


def test_all_reports_are_written_and_reconciled(spark, input_dir, tmp_path):
    metrics_df = all_reports_job(spark, input_dir, str(tmp_path))
    assert collect_sorted_rows(metrics_df) == sort_rows(plain.report_figures(LINES))
    assert_occurrences_written(tmp_path / "author_words")
    for name in SORTED_JOBS:
        assert read_output_lines(tmp_path / name) == EXPECTED_REPORTS[name]

    samples.write_lines(tmp_path / "word_counts", ["surplus\t : 1"], "part-99999")
    with pytest.raises(TotalsMismatchError):
        reconcile_reports(spark, str(tmp_path))


def test_diff_ignores_order_but_not_duplicates(spark, tmp_path):
    old = ["Bo=>\tmore : \t1", "An=>\ttime : \t1, tide : \t1, time : \t1"]
    new = ["An=>\ttide : \t1, time : \t1", "Bo=>\tmore : \t1"]
    report_dirs = samples.write_lines(tmp_path / "old", old), samples.write_lines(
        tmp_path / "new", new
    )
    assert collect_sorted_rows(diff_reports(spark, *report_dirs)) == [
        (new[0], 0, 1),
        (old[1], 1, 0),
    ]
    assert collect_sorted_rows(diff_reports(spark, *report_dirs, profiles=True)) == [
        ("An=>\ttime : \t1", 2, 1)
    ]
