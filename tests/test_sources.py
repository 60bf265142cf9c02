import bz2
import gzip
import random
import zlib

import pytest

from quotemill.sinks.text import write_report
from quotemill.sources import raw_files, reports
from quotemill.sources.tables import read_table
from quotemill.sources.text import (
    folder_fingerprint,
    list_files,
    read_lines,
    read_quote_folder_compacted,
)
from tests.support import plain, samples
from tests.support.fixtures import settings
from tests.support.results import sort_rows, list_part_files, collect_sorted_rows

COMPRESSORS = {"gz": gzip.compress, "bz2": bz2.compress, "deflate": zlib.compress}


def test_read_lines_matches_python_reference(spark, tmp_path):
    folder = samples.write_files(tmp_path / "in put", samples.EDGE_CASE_FILES)
    expected = sort_rows(plain.folder_lines(samples.EDGE_CASE_FILES))
    assert collect_sorted_rows(read_lines(spark, folder)) == expected
    assert collect_sorted_rows(read_lines(spark, f"file://{folder}/")) == expected


@pytest.mark.parametrize("name", ["in[1]", "in*", "in?", "in{1,2}", "in\\1"])
def test_folder_name_is_not_treated_as_glob(spark, tmp_path, name):
    samples.write_lines(tmp_path / "in1", ["Sibling\twrong"])
    folder = samples.write_lines(tmp_path / name, ["Ann\tright"])
    assert collect_sorted_rows(read_lines(spark, folder)) == [
        ("lines.txt", "Ann\tright")
    ]
    assert collect_sorted_rows(reports.read_report(spark, folder)) == [("Ann\tright",)]


@pytest.mark.parametrize("name", ["noise.txt", "noise.gz"])
def test_invalid_utf8_decoding_matches_python(spark, tmp_path, name, monkeypatch):
    monkeypatch.setattr(raw_files, "_BLOCK_BYTES", 17)
    # Generate random input from line terminators and UTF-8 boundary bytes.
    boundary_bytes = b"a\t\r\n\x00\x7f\x80\x8f\x90\x9f\xa0\xbb\xbf\xc0\xc2\xdf\xe0\xed\xef\xf0\xf4\xf5\xff"
    files = {name: bytes(random.Random(1).choices(boundary_bytes, k=50_000))}
    folder = samples.write_files(tmp_path, files)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        actual = collect_sorted_rows(read_lines(spark, folder))
    assert actual == sort_rows(plain.folder_lines(files))


def test_reads_compressed_and_plain_files_with_same_extension(spark, tmp_path):
    files = {
        f"a b+%.{suffix}": compress(b"Ann\tline\n")
        for suffix, compress in COMPRESSORS.items()
    }
    files |= {
        f"b.{suffix}": b"Ann\tline\n"
        for suffix in (*COMPRESSORS, "GZ", "zst", "lz4", "snappy")
    }
    folder = samples.write_files(tmp_path, files)
    assert collect_sorted_rows(read_lines(spark, folder)) == sort_rows(
        (name, "Ann\tline") for name in files
    )


@pytest.mark.parametrize("suffix", COMPRESSORS)
def test_corrupt_compressed_file_fails_scan(spark, tmp_path, suffix):
    # Simulate a compressed file truncated mid-stream.
    truncated = COMPRESSORS[suffix]("\n".join(samples.random_lines(200)).encode())[:500]
    with pytest.raises(Exception, match="damaged|FAILED_READ_FILE"):
        read_lines(
            spark, samples.write_files(tmp_path, {f"a.{suffix}": truncated})
        ).collect()


@pytest.mark.parametrize("suffix", ["gz", "_COPYING_"])
def test_files_with_misleading_suffixes_are_not_skipped(spark, tmp_path, suffix):
    files = {
        f"{name}.{suffix}": content for name, content in samples.EDGE_CASE_FILES.items()
    }
    folder = samples.write_files(tmp_path / "in put", files)
    expected = plain.folder_lines(files)
    assert collect_sorted_rows(read_lines(spark, folder)) == sort_rows(expected)
    assert {(name,) for name, _ in expected} <= set(
        collect_sorted_rows(list_files(spark, folder))
    )


def test_empty_folder_has_no_lines(spark, tmp_path):
    assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == []


@pytest.mark.parametrize(("n_files", "is_packed"), [(3, False), (600, True)])
def test_many_small_files_are_compacted_to_parquet(spark, tmp_path, n_files, is_packed):
    files = {f"{i}.txt": b"Ann\tquote %d\nno tab\n" % i for i in range(n_files)}
    quotes_df = read_quote_folder_compacted(spark, samples.write_files(tmp_path, files))
    assert collect_sorted_rows(quotes_df) == sort_rows(
        ("Ann", f"quote {i}") for i in range(n_files)
    )
    assert {file.endswith(".parquet") for file in quotes_df.inputFiles()} == {is_packed}


def test_fingerprint_depends_only_on_visible_files(spark, tmp_path):
    folder = samples.write_lines(tmp_path, ["Ann\tfirst"])
    original = folder_fingerprint(spark, folder)
    samples.write_lines(tmp_path, ["Ann\tunseen"], "_notes")
    assert folder_fingerprint(spark, folder) == original
    samples.write_lines(tmp_path, ["Ann\tchanged"])
    assert folder_fingerprint(spark, folder) != original


@pytest.mark.usefixtures("as_if_large")
def test_lines_are_numbered_across_files_and_splits_without_a_shuffle(
    spark, tmp_path, capsys
):
    numbers_df = spark.range(1, 3001)
    write_report(numbers_df, "id", numbers_df.id.cast("string"), str(tmp_path))
    assert len(list_part_files(tmp_path)) > 1
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        report_df = reports.read_report(spark, str(tmp_path), numbered=True)
    rows = report_df.collect()
    report_df.explain()
    assert "- Exchange" not in capsys.readouterr().out
    assert sorted(rows, key=lambda row: row.line_no) == [
        (str(n), n) for n in range(1, 3001)
    ]


def test_only_tables_with_few_partitions_are_repartitioned(spark, small_dir, tmp_path):
    single_file_df = read_table(spark, small_dir, "quote_lines", spread=True)
    assert (
        single_file_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )
    single_file_df.write.parquet(str(tmp_path / "quote_lines.parquet"))
    multi_file_df = read_table(spark, str(tmp_path), "quote_lines", spread=True)
    assert multi_file_df.sameSemantics(read_table(spark, str(tmp_path), "quote_lines"))
