"""Test shuffle volume and partition sizes when data exceeds the broadcast or per-task limits."""

import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from quotemill.analytics import phrases
from quotemill.models.clusters import cluster_authors
from quotemill.operators.graph import pagerank
from quotemill.operators.joins import BROADCAST_LIMIT_SETTING, LookupTable
from quotemill.operators.profiles import concat_entries
from quotemill.operators.sizing import TASK_TEXT_SETTING
from quotemill.plans import reports
from quotemill.plans.phased_profiles import PhasedProfileJob
from quotemill.streaming import lines
from quotemill.workspace import materialize
from tests.support import plain, samples
from tests.support.fixtures import settings
from tests.support.results import (
    list_part_files,
    make_quotes_df,
    collect_sorted_rows,
    read_output_lines,
)


@pytest.fixture
def written_plans(capsys, monkeypatch):
    """Return a function listing the executed plans of DataFrames written since its last call."""
    written_dfs = []
    original_write = DataFrame.write.fget
    recording_write = property(lambda df: written_dfs.append(df) or original_write(df))
    monkeypatch.setattr(DataFrame, "write", recording_write)

    def get_executed_plan(df):
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return lambda: [
        get_executed_plan(written_dfs.pop(0)) for _ in range(len(written_dfs))
    ]


def shuffle_row_counts(*plans):
    """Return the row count of each shuffle stage in the given plans."""
    counts = re.findall(r"ShuffleQueryStage .*rowCount=([^)]+)", "".join(plans))
    return [float(count) for count in counts]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_partial_broadcast_join_matches_regular_join(spark, how):
    lookup_df = spark.createDataFrame(
        [(n, n) for n in [*range(40), None]], "key INT, n INT"
    )
    left_df = spark.createDataFrame(
        [(7, n) for n in [*range(45), None] * 2], "value INT, key_a INT"
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        actual_df = LookupTable(lookup_df, "key", weight="n").join_stored(
            left_df, how, "_a"
        )
    expected_df = left_df.join(lookup_df.toDF("key_a", "n_a"), "key_a", how)
    assert actual_df.columns == expected_df.columns and collect_sorted_rows(
        actual_df
    ) == collect_sorted_rows(expected_df)


def test_pagerank_does_not_shuffle_hub_edges(spark, written_plans):
    edges = [*combinations(range(60), 2), *((n % 60, n) for n in range(60, 260))]
    edges_df = spark.createDataFrame(edges, "a INT, b INT").withColumn(
        "weight", F.col("b") % 3 + 1
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        scores = dict(pagerank(edges_df, 2, 0.85).select("node", "score").collect())
    assert 0 < sum(shuffle_row_counts(written_plans()[-1])) < len(edges)
    assert scores == pytest.approx(
        dict(pagerank(edges_df, 2, 0.85).select("node", "score").collect())
    )


def test_clustering_shuffles_full_counts_table_only_once(spark, written_plans):
    count_rows = [
        (f"A{n}", f"common{n % 2}-{word}", 3) for n in range(60) for word in range(20)
    ]
    count_rows += [
        (f"A{n}", f"rare{n % 30}-{word}", 1) for n in range(60) for word in range(5)
    ]
    counts_df = spark.createDataFrame(
        count_rows, "author STRING, word STRING, n BIGINT"
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: "8000"}):
        assignments = cluster_authors(counts_df, k=2).collect()
    assert (
        sum(n > 0.9 * len(count_rows) for n in shuffle_row_counts(*written_plans()))
        == 1
    )
    assert {(int(row.author[1:]) % 2, row.cluster_no) for row in assignments} == {
        (0, 0),
        (1, 1),
    }


@pytest.fixture
def crowded_quotes(spark):
    """Return a single partition of quotes, skewed towards one hot author and null authors."""
    pairs = plain.quotes(samples.random_lines(300))
    pairs += [(name, quote) for name in ("Prolific", None) for _, quote in pairs[:150]]
    pairs += [(f"Rare {n}", quote) for n, (_, quote) in enumerate(pairs[:100])]
    return make_quotes_df(spark, [*pairs, ("Mute", None)]).coalesce(1)


def most_text_in_a_task(quotes):
    partition_sizes_df = quotes.groupBy(F.spark_partition_id()).agg(
        F.sum(F.octet_length("quote_text"))
    )
    return max(n_bytes or 0 for _, n_bytes in partition_sizes_df.collect())


def spy_on_inputs(monkeypatch, module, name):
    inputs, original_func = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: inputs.append(args[0]) or original_func(*args)
    )
    return inputs


def test_recurring_phrases_bounds_partition_size(spark, crowded_quotes, monkeypatch):
    expected = collect_sorted_rows(phrases.recurring_phrases(crowded_quotes))
    inputs = spy_on_inputs(monkeypatch, phrases, "words_in_context")
    limit = most_text_in_a_task(crowded_quotes) // 8
    with settings(spark, {TASK_TEXT_SETTING: str(limit)}):
        assert (
            collect_sorted_rows(phrases.recurring_phrases(crowded_quotes))
            == expected
            != []
        )
    assert max(map(most_text_in_a_task, inputs)) < 1.5 * limit


def test_new_word_stream_repartitions_single_large_file(spark, tmp_path, monkeypatch):
    inputs = spy_on_inputs(monkeypatch, lines, "word_occurrences")
    batch_df = spark.range(2000, numPartitions=1).selectExpr(
        "id AS line_id",
        "TIMESTAMP_NTZ '2024-01-01' AS landed_at",
        "'Ann\\ttime' AS line_text",
    )
    new_words_df = lines.NewWordStream(spark, str(tmp_path)).transform(batch_df)
    assert collect_sorted_rows(new_words_df.drop("first_day")) == [("time", 0, "Ann")]
    assert most_text_in_a_task(inputs[0]) < 2000 * len("time") / 16


def test_word_cooccurrence_bounds_partition_size(spark, crowded_quotes, monkeypatch):
    expected = collect_sorted_rows(phrases.word_cooccurrence(crowded_quotes))
    inputs = spy_on_inputs(monkeypatch, phrases, "nearby_word_pairs")
    limit = most_text_in_a_task(crowded_quotes) // 8
    with settings(spark, {TASK_TEXT_SETTING: str(limit)}):
        assert (
            collect_sorted_rows(phrases.word_cooccurrence(crowded_quotes))
            == expected
            != []
        )
    assert most_text_in_a_task(inputs[0]) < 1.5 * limit


@pytest.fixture
def input_dir(tmp_path, as_if_large):
    return samples.write_lines(tmp_path / "input", samples.EDGE_CASE_LINES)


@pytest.fixture
def count_lines():
    return plain.reports(samples.EDGE_CASE_LINES)["author_word_counts"]


def test_profiles_are_not_shuffled_after_aggregation(
    spark, input_dir, count_lines, tmp_path, written_plans
):
    job = PhasedProfileJob.under(
        spark, input_dir, str(tmp_path / "output"), legacy=True
    )
    job.run()
    assert len(shuffle_row_counts(written_plans()[-1])) == 1
    assert read_output_lines(job.profiles_dir) == plain.profile_report(
        count_lines, True
    )


def test_entry_count_join_does_not_shuffle_long_profiles(
    spark, input_dir, tmp_path, written_plans
):
    job = PhasedProfileJob.under(
        spark, input_dir, str(tmp_path / "output"), legacy=True
    )
    job.run()
    expected = collect_sorted_rows(materialize(job.read_result(numbered=True)))
    with settings(spark, {BROADCAST_LIMIT_SETTING: str(55 * len(expected))}):
        assert (
            collect_sorted_rows(materialize(job.read_result(numbered=True))) == expected
        )
    assert 0 < max(shuffle_row_counts(written_plans()[-1])) < len(expected)


def test_lines_are_counted_and_sorted_in_one_shuffle(
    spark, input_dir, count_lines, tmp_path, written_plans
):
    job = PhasedProfileJob.under(spark, input_dir, str(tmp_path / "output"))
    job.write_words()
    job.write_counts()
    [n_shuffled] = shuffle_row_counts(written_plans()[-1])
    assert n_shuffled < len(read_output_lines(job.words_dir))
    assert read_output_lines(job.counts_dir) == count_lines


def test_resumed_job_shuffles_only_three_times_in_total(
    spark, input_dir, count_lines, tmp_path, written_plans
):
    class FailingJob(PhasedProfileJob):
        def write_counts(self):
            raise InterruptedError

    with pytest.raises(InterruptedError):
        FailingJob.under(spark, input_dir, str(tmp_path / "output")).run()
    job = PhasedProfileJob.under(spark, input_dir, str(tmp_path / "output"))
    job.run(resume=True)
    assert len(shuffle_row_counts(*written_plans()[1:])) == 2
    assert read_output_lines(job.profiles_dir) == plain.profile_report(
        count_lines, False
    )


def test_profile_entries_are_shuffled_as_one_row(spark, tmp_path, written_plans):
    input_lines = [
        f"{name}\t{' '.join(samples.VOCABULARY[:50] * 3)}" for name in ("Ann", "Bob")
    ]
    source_dir = samples.write_lines(tmp_path / "input", input_lines)
    job = PhasedProfileJob.under(spark, source_dir, str(tmp_path / "output"))
    job.write_words()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        job.write_counts()
        job.write_profiles()
        assert shuffle_row_counts(*written_plans()[1:]) == [
            len(read_output_lines(job.counts_dir)),
            2,
        ]


def test_range_partitioning_preserves_edge_case_entries(spark):
    # The last value is deliberately invalid UTF-8.
    values = [b"a", b"a", b"b\na", b"b\na", b"\n", b"", b"", None, b"c, d", b"e\xff"]
    rows = [(label, value) for label in ("Ann", "", None) for value in values] + [
        ("Mute", None)
    ]
    raw_df = spark.createDataFrame(rows, "label STRING, entry BINARY").coalesce(2)
    entries_df = raw_df.withColumn("entry", F.col("entry").cast("string"))
    range_df, hash_df = (
        concat_entries(entries_df, "label", in_ranges=in_ranges, n=F.lit(1))
        for in_ranges in (True, False)
    )
    columns = "label", "n", F.hex("profile")
    assert collect_sorted_rows(range_df.select(*columns)) == collect_sorted_rows(
        hash_df.select(*columns)
    )


@pytest.mark.usefixtures("as_if_large")
def test_partition_count_scales_with_input_size_in_every_phase(spark, tmp_path):
    input_lines = [
        f"Author {n}\t{' '.join(samples.VOCABULARY[:20])}" for n in range(100)
    ]
    source_dir = samples.write_lines(tmp_path / "input", input_lines)
    job = PhasedProfileJob.under(spark, source_dir, str(tmp_path / "output"))
    with settings(spark, {TASK_TEXT_SETTING: str(len("".join(input_lines)) // 8)}):
        assert min(len(list_part_files(phase_dir)) for phase_dir in job.run()) >= 8
    count_lines = plain.reports(input_lines)["author_word_counts"]
    assert read_output_lines(job.profiles_dir) == plain.profile_report(
        count_lines, False
    )


@pytest.mark.usefixtures("as_if_large")
def test_word_count_partitions_scale_with_input_size(spark, tmp_path):
    input_lines = samples.random_lines(500)
    source_dir = samples.write_lines(tmp_path / "input", input_lines)
    report_dir = str(tmp_path / "report")
    with settings(spark, {TASK_TEXT_SETTING: str(len("".join(input_lines)) // 12)}):
        reports.author_word_count_job(spark, source_dir, report_dir)
    assert len(list_part_files(report_dir)) >= 12
    assert (
        read_output_lines(report_dir)
        == plain.reports(input_lines)["author_word_counts"]
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
