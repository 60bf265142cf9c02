import hashlib
import os
from collections import Counter
from itertools import compress, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.queries import suffix_array_dedup
from quotemill.llm.repeats import remove_repeats
from quotemill.llm.suffix_array import permuted_lcp_array, suffix_array
from tests.llm.support import make_documents_df, edge_case_documents, random_text
from tests.support.results import sort_rows, collect_sorted_rows, read_table_rows

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"\0", b"\xff", b"aab" * 9]), max_size=90
)


def remove_repeats_brute_force(docs, min_bytes):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    window_counts = Counter(
        hash(text[i : i + min_bytes])
        for _, text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    for doc_id, text in texts:
        keep_mask = bytearray(b"\1" * len(text))
        for i in range(len(text) - min_bytes + 1):
            if window_counts[hash(text[i : i + min_bytes])] > 1:
                keep_mask[i : i + min_bytes] = bytes(min_bytes)
        removed_runs = (
            list(run)
            for keep, run in groupby(range(len(text)), keep_mask.__getitem__)
            if not keep
        )
        spans = [(run[0], run[-1] + 1) for run in removed_runs]
        yield doc_id, len(text), spans, bytes(compress(text, keep_mask))


def run_remove_repeats(spark, docs, **options):
    rows = remove_repeats(make_documents_df(spark, docs), **options).collect()
    return sort_rows(
        (i, n, list(map(tuple, spans)), bytes(deduped)) for i, n, spans, deduped in rows
    )


@settings(deadline=None, max_examples=300)
@given(st.binary(max_size=200) | REPETITIVE_CHUNKS.map(b"".join))
def test_suffix_array_and_lcp_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    suffix_order = suffix_array(data)
    assert suffix_order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    suffixes = [b"", *(text[i:] for i in suffix_order)]
    expected = [len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
    assert permuted_lcp_array(data, suffix_order)[suffix_order].tolist() == expected


def test_edge_case_rows_and_min_length_boundary(spark):
    passage = random_text("shared", 100)
    docs = edge_case_documents() + [
        (20, f"<{passage[:200]}>"),
        (21, f"[{passage[:200]}]"),
        (22, f"<{passage[300:499]}>"),
        (23, f"[{passage[300:499]}]"),
        (24, random_text("across", 80)[:150]),
        (25, random_text("across", 80)[150:300]),
        (26, random_text("across", 80)),
        (27, random_text("twice", 50) + "|" + random_text("twice", 50)),
        (28, random_text("long", 30_000)[32_000:34_000]),
    ]
    actual = run_remove_repeats(spark, docs)
    assert actual == sort_rows(remove_repeats_brute_force(docs, 200))
    spans = {doc_id: spans for doc_id, _, spans, _ in actual}
    assert (spans[20], spans[22], spans[26], spans[9]) == (
        [(1, 201)],
        [],
        [],
        [(0, 3000)],
    )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_boilerplate_is_split_without_missing_repeats(spark):
    boilerplate = random_text("boilerplate", 4)
    docs = [
        (n, f"{random_text(n % 31, 3)} {boilerplate} {random_text(100 + n % 47, 3)}")
        for n in range(60)
    ]
    docs += [(99, random_text("flood", 20))] * 30
    actual = run_remove_repeats(
        spark, docs, min_bytes=40, shard_bytes=500, crowded_passages=3
    )
    assert actual == sort_rows(remove_repeats_brute_force(docs, 40))


def test_empty_table(spark):
    assert run_remove_repeats(spark, []) == []


def test_query_matches_brute_force_on_sample_data(spark, small_dir):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(small_dir, "documents")
    ]
    assert collect_sorted_rows(suffix_array_dedup(spark, small_dir)) == sort_rows(
        (doc_id, n, n - len(deduped), len(spans), hashlib.sha256(deduped).hexdigest())
        for doc_id, n, spans, deduped in remove_repeats_brute_force(docs, 200)
    )
