import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from math import log
from pathlib import Path
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotemill.llm import bm25, chunks, packing, retrieval
from quotemill.llm.bm25 import (
    CorpusStatistics,
    QueryBatch,
    QueryIndex,
    Shard,
    ShardIndex,
)
from quotemill.llm.encoding import Encoder
from quotemill.llm.packing import pack_by_retrieval, build_training_sequences
from quotemill.llm.queries import retrieval_packing, tokenizer_file
from quotemill.llm.words import HashedWords
from tests.llm.support import make_documents_df, edge_case_documents, random_text
from tests.support.results import collect_sorted_rows, read_table_rows

FRAGMENTS = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", " ", "　", "'s", "'", "a"]
FRAGMENTS += ["The", "é", "漢", "😀", "12", "!?", "<", "<|endoftext|>", "\x00"]
EDGE_CASE_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
LATIN_TEXT = st.text(st.characters(min_codepoint=32, max_codepoint=0x24F), max_size=20)


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def assert_gapless(segments, window):
    """Assert that segments are contiguous and fit the window; return the underfilled sequence count."""
    sequence_lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert (
            segment.offset == sequence_lengths[segment.sequence_id]
            and segment.length > 0
        )
        sequence_lengths[segment.sequence_id] += segment.length
    assert max(sequence_lengths.values()) <= window
    return sum(n < window for n in sequence_lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_under_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(chunks, "_MEMO_BYTES", 2000)
    encoder = Encoder(tokenizer_file(name))
    tokenizer = Tokenizer.from_file(tokenizer_file(name))

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            EDGE_CASE_TEXT | LATIN_TEXT | st.text(max_size=20), min_size=1, max_size=4
        )
    )
    def check(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    check()


def test_word_hashes_ignore_case_and_punctuation_in_any_script():
    prefix = "x" * 40
    texts = ["Éa—b2, «ÉA» 漢字", "", f"{prefix}a {prefix}b {prefix}a", "éa b2 éa 漢 字"]
    raw, empty, long_words, normalized = (
        HashedWords.of(pa.array(texts)).as_lists().to_pylist()
    )
    assert raw == normalized and len(set(raw)) == 4 and empty == []
    assert long_words[0] == long_words[2] != long_words[1]


def test_index_scores_match_bm25_formula():
    texts = [
        f"{random_text(n % 7, 5)} {random_text(100 + n % 40, 3)} the the {n}"
        for n in range(120)
    ] + [""]
    bags = [Counter(re.findall(r"\w+", text)) for text in texts]
    doc_freq = Counter(word for bag in bags for word in bag)
    avg_doc_len = sum(bag.total() for bag in bags) / len(bags)

    def term_score(word, bag):
        idf = log(1 + (len(bags) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5))
        return (
            idf
            * bag[word]
            * 2.2
            / (bag[word] + 1.2 * (0.25 + 0.75 * bag.total() / avg_doc_len))
        )

    words = HashedWords.of(pa.array(texts))
    shard = Shard.of(words)
    index = ShardIndex(
        shard, CorpusStatistics.from_counts(shard.spreads, 121, len(words.hashes))
    )
    for seed in (0, 50, 120):
        expected = [sum(term_score(word, bag) for word in bags[seed]) for bag in bags]
        assert index.scores(seed) == pytest.approx(expected, rel=1e-4)


@pytest.mark.usefixtures("as_if_large")
def test_every_token_of_edge_case_rows_is_packed_exactly_once(
    spark, vocabulary, ids_of
):
    docs = edge_case_documents() + [(77, random_text("flood", 100))] * 200
    segments_df = pack_by_retrieval(
        make_documents_df(spark, docs), vocabulary, window=256, shard_bytes=8000
    )
    segments = segments_df.collect()
    assert_gapless(segments, 256)
    actual = Counter(
        (segment.doc_id, segment.doc_tokens, pos, token)
        for segment in segments
        for pos, token in enumerate(
            np.frombuffer(segment.ids, "<u4").tolist(), segment.start
        )
    )
    encoded = [(doc_id, ids_of(text)) for doc_id, text in docs]
    assert actual == Counter(
        (i, len(ids), *pos_token) for i, ids in encoded for pos_token in enumerate(ids)
    )


def test_sequences_group_related_documents_and_are_padded(spark, vocabulary):
    docs = [
        (n, f"{random_text(f'subject {n % 5}', 8)} {random_text(n, 8)}")
        for n in range(200)
    ]
    segments_df = pack_by_retrieval(
        make_documents_df(spark, docs), vocabulary, window=256
    )
    sequences = build_training_sequences(
        segments_df, pad_id=50256, window=256
    ).collect()
    mixed_topic_sequences = [
        row for row in sequences if len({doc_id % 5 for doc_id in row.doc_ids}) > 1
    ]
    assert len(sequences) > 30 and len(mixed_topic_sequences) <= 4
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == 256 and (ids == 50256).sum() == 256 - row.n_tokens
    repartitioned_df = make_documents_df(spark, docs[::-1]).repartition(3)
    assert collect_sorted_rows(
        pack_by_retrieval(repartitioned_df, vocabulary, window=256)
    ) == collect_sorted_rows(segments_df)


def reference_scores(texts):
    """Return a BM25 matrix whose row ``n`` scores every text with text ``n`` as the query."""
    bags = [Counter(text.split()) for text in texts]
    doc_freq = Counter(word for bag in bags for word in bag)
    avg_doc_len = sum(bag.total() for bag in bags) / len(bags)

    def term_score(word, bag):
        idf = log(1 + (len(bags) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5))
        return (
            idf
            * bag[word]
            * 2.2
            / (bag[word] + 1.2 * (0.25 + 0.75 * bag.total() / avg_doc_len))
        )

    return np.array(
        [
            [sum(term_score(w, bag) for w in query & bag) for bag in bags]
            for query in bags
        ]
    )


@pytest.mark.parametrize("dense_terms", [5, 4096])
def test_block_scoring_returns_top_k_with_stable_tie_order(monkeypatch, dense_terms):
    monkeypatch.setattr(bm25, "BLOCK_DOCS", 16)
    monkeypatch.setattr(bm25, "_DENSE_FROM", 8)
    monkeypatch.setattr(bm25, "_DENSE_TERMS", dense_terms)
    monkeypatch.setattr(bm25, "_HITS_PER_STEP", 50)
    # Three synthetic languages that share a few words; each text appears three times.
    texts = [
        f"{random_text(n % 3, 40)} {random_text(9 + n % 7, 3)} {random_text(99 + n, n % 9)}"
        for n in range(50)
    ]
    texts = [*texts, ""] * 3
    words = HashedWords.of(pa.array(texts))
    shard = Shard.of(words)
    doc_numbers = np.arange(len(texts))
    corpus_stats = CorpusStatistics.from_counts(
        shard.spreads, len(texts), len(words.hashes)
    )
    index = ShardIndex(shard, corpus_stats)
    candidate_mask = doc_numbers % 5 > 0

    scorer = QueryIndex(QueryBatch.of(shard.terms_of(doc_numbers)))
    top_k = retrieval._TopKMatches(len(texts), 7)
    expected = reference_scores(texts)
    for docs, scores in scorer.block_scores(index, candidate_mask):
        assert np.allclose(
            scores[:, scorer.columns].T, expected[:, docs], rtol=1e-6, atol=0
        )
        top_k.offer(docs, 1000 + docs, scores)
    matches, lengths = retrieval._merge_top_matches(
        *([table[scorer.columns]] for table in top_k.tables()), 7
    )
    for seed in doc_numbers:
        ranked = doc_numbers[candidate_mask][
            np.argsort(-index.scores(seed)[candidate_mask], kind="stable")[:7]
        ]
        assert retrieval._decode_doc_numbers(matches[seed]).tolist() == ranked.tolist()
        assert lengths[seed].tolist() == (1000 + ranked).tolist()


def test_matmul_is_split_by_language_and_scores_mixed_texts(monkeypatch):
    op_counts, original_matmul = [], np.matmul

    def matmul_spy(doc_matrix, query_matrix, out):
        op_counts.append(doc_matrix.size * query_matrix.shape[1])
        return original_matmul(doc_matrix, query_matrix, out=out)

    # Three synthetic languages with 60 texts each, plus one text containing all of their words.
    languages = [" ".join(f"{prefix}{n}" for n in range(40)) for prefix in "abc"]
    texts = [*languages * 60, " ".join(languages)]
    words = HashedWords.of(pa.array(texts))
    shard = Shard.of(words)
    doc_numbers = np.arange(len(texts))
    corpus_stats = CorpusStatistics.from_counts(
        shard.spreads, len(texts), len(words.hashes)
    )
    scorer = QueryIndex(QueryBatch.of(shard.terms_of(doc_numbers)))
    expected = reference_scores(texts)

    monkeypatch.setattr(np, "matmul", matmul_spy)
    actual = np.full(expected.shape, np.nan)
    for docs, scores in scorer.block_scores(
        ShardIndex(shard, corpus_stats), doc_numbers >= 0
    ):
        actual[:, docs] = scores[:, scorer.columns].T
    assert np.allclose(actual, expected, rtol=1e-6, atol=0)
    assert 0 < sum(op_counts) <= 3 * 40 * 61 * 61


def test_tied_scores_are_sorted_only_if_they_can_enter_top_k(monkeypatch):
    top_k = retrieval._TopKMatches(1, 3)
    sort_sizes = []
    original_stable_order = retrieval.stable_order

    def stable_order_spy(keys):
        sort_sizes.append(len(keys))
        return original_stable_order(keys)

    monkeypatch.setattr(retrieval, "stable_order", stable_order_spy)
    for doc_numbers in np.arange(20, 40, 2), np.arange(50, 60), np.arange(21, 41, 2):
        top_k.offer(doc_numbers, doc_numbers, np.zeros((10, 1), np.float32))
    assert sort_sizes == [10, 0, 10]
    assert sorted(retrieval._decode_doc_numbers(top_k.tables()[0][0])) == [20, 21, 22]


def test_later_passes_read_fewer_postings_and_shard_files_are_deleted(
    spark, vocabulary, monkeypatch
):
    pass_stats = []
    shard_files = set()
    original_search = retrieval.CorpusIndex.search

    def search_spy(index, queries, unused, depth):
        n_postings = sum(
            len(retrieval._deserialize_array(blob))
            for blob in index.table.toArrow()["docs"]
        )
        pass_stats.append((n_postings, unused.sum()))
        shard_files.update(
            Path(unquote(urlparse(uri).path)) for uri in index.table.inputFiles()
        )
        return original_search(index, queries, unused, depth)

    monkeypatch.setattr(packing, "_WINDOWS_PER_CHAIN", 6)
    monkeypatch.setattr(retrieval.CorpusIndex, "search", search_spy)
    docs_df = make_documents_df(spark, [(n, random_text(n % 6, 10)) for n in range(90)])
    segments = pack_by_retrieval(
        docs_df, vocabulary, window=128, shard_bytes=8192
    ).collect()
    assert {segment.doc_id for segment in segments} == set(range(90))
    assert len(pass_stats) > 4 and all(
        n_stored <= 2 * 10 * n_unused for n_stored, n_unused in pass_stats
    )
    assert shard_files and not any(map(Path.exists, shard_files))


@pytest.mark.parametrize("texts", [[""] * 8, [f"only{n}" for n in range(8)]])
def test_documents_without_shared_words_are_ordered_by_id(spark, vocabulary, texts):
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    segments_df = pack_by_retrieval(
        docs_df, vocabulary, window=5, shard_bytes=1024
    ).filter("start = 0")
    assert [
        row.doc_id for row in segments_df.orderBy("sequence_id", "offset").collect()
    ] == [*range(8)]


def test_seed_retrieves_nearest_neighbour_across_shards(spark, vocabulary):
    docs = [
        (n, f"{random_text(n, 20)} {'link' if n in (0, 17) else 'z' * (n + 1)}")
        for n in range(24)
    ]
    segments_df = pack_by_retrieval(
        make_documents_df(spark, docs), vocabulary, shard_bytes=1024
    )
    first_sequence = (
        build_training_sequences(segments_df, pad_id=0).orderBy("sequence_id").first()
    )
    assert first_sequence.doc_ids[:2] == [0, 17] and len(first_sequence.doc_ids) == 24


def test_competing_chains_each_select_the_best_unused_document(
    spark, vocabulary, monkeypatch
):
    placements = []
    original_chained_places = packing.chained_places

    def chained_places_spy(index, window):
        placements.extend(original_chained_places(index, window))
        return iter(placements)

    # Use many short chains with few matches each, so that seeds lose their candidates to other
    # chains and must query again.
    monkeypatch.setattr(packing, "_WINDOWS_PER_CHAIN", 3)
    monkeypatch.setattr(packing, "_FIRST_DEPTH", 2)
    monkeypatch.setattr(packing, "_PLACES_PER_WRITE", 50)
    monkeypatch.setattr(packing, "chained_places", chained_places_spy)
    texts = [
        f"{random_text(n % 7, 4)} {random_text(50 + n % 11, 3)} {random_text(99 + n, n % 9)}"
        for n in range(90)
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    segments = pack_by_retrieval(
        docs_df, vocabulary, window=128, shard_bytes=4096
    ).collect()
    assert (
        1 < assert_gapless(segments, 128) <= len({chain for _, chain, _ in placements})
    )

    seed_by_sequence = {
        segment.sequence_id: segment.doc_id
        for segment in segments
        if segment.offset == 0
    }
    seed_by_doc = {
        segment.doc_id: seed_by_sequence[segment.sequence_id]
        for segment in segments
        if segment.offset
    }
    scores = reference_scores(texts)
    unused = np.ones(len(texts), bool)
    for doc_id, _, _ in placements:
        if doc_id in seed_by_doc:
            seed_scores = scores[seed_by_doc[doc_id]]
            assert seed_scores[doc_id] == pytest.approx(
                seed_scores[unused].max(), rel=1e-5
            )
        unused[doc_id] = False
    assert len(seed_by_doc) > 70 and len(placements) == 90 and not unused.any()


@pytest.mark.parametrize("shard_bytes", [1024, packing.SHARD_BYTES])
def test_rare_word_idf_is_unaffected_by_common_word_with_similar_hash(
    spark, vocabulary, shard_bytes
):
    words = [f"w{n}" for n in range(20_000)]
    hashes = HashedWords.of(pa.array(words)).hashes
    order = hashes.argsort()
    closest = np.diff(hashes[order]).argmin()
    rare, common = (words[i] for i in order[closest : closest + 2])
    texts = [
        f"{rare} usual",
        "usual a",
        "usual b",
        f"{rare} c",
        "",
        "",
        *[f"{common} d"] * 12,
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    segments_df = pack_by_retrieval(docs_df, vocabulary, shard_bytes=shard_bytes)
    assert build_training_sequences(segments_df, pad_id=0).first().doc_ids[:4] == [
        0,
        3,
        1,
        2,
    ]


def test_index_is_sent_to_workers_in_small_arrow_batches(
    spark, vocabulary, monkeypatch
):
    batch_limits = []
    original_map_batches = retrieval.map_batches
    original_to_arrow = type(spark.range(0)).toArrow

    def map_batches_spy(*args):
        def to_arrow_spy():
            batch_limits.append(
                spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
            )
            return original_to_arrow(mapped_df)

        mapped_df = original_map_batches(*args)
        mapped_df.toArrow = to_arrow_spy
        return mapped_df

    monkeypatch.setattr(retrieval, "map_batches", map_batches_spy)
    docs_df = make_documents_df(spark, [(n, random_text(n % 3, 20)) for n in range(12)])
    pack_by_retrieval(docs_df, vocabulary, shard_bytes=1024)
    assert set(batch_limits) == {"4m"}


def test_indexing_peak_memory_is_bounded_by_multiple_of_shard_size(vocabulary):
    texts = pa.array([random_text(n % 20, 600) for n in range(1000)])
    encoder = Encoder(vocabulary)
    tracemalloc.start()
    try:
        lengths, shard = packing._build_inverted_index(
            pa.record_batch({"text": texts}), encoder
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 9 * texts.nbytes
    assert np.array_equal(lengths, np.diff(encoder.encode(texts)[1]) + 1)
    assert all(map(np.array_equal, shard, Shard.of(HashedWords.of(texts))))


def test_empty_table(spark, vocabulary):
    assert (
        collect_sorted_rows(pack_by_retrieval(make_documents_df(spark, []), vocabulary))
        == []
    )


def test_query_packs_all_tokens_of_sample_data(spark, small_dir, ids_of):
    encoded = {
        doc["doc_id"]: ids_of(doc["text"])
        for doc in read_table_rows(small_dir, "documents")
    }
    segments = retrieval_packing(spark, small_dir).collect()
    assert assert_gapless(segments, 2048) <= 1
    packed_lengths = dict.fromkeys(encoded, 0)
    for segment in sorted(segments, key=lambda segment: segment.start):
        ids = encoded[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            packed_lengths[segment.doc_id],
            len(ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            np.array(ids[segment.start :][: segment.length], "<u4")
        )
        packed_lengths[segment.doc_id] += segment.length
    assert packed_lengths == {doc_id: len(ids) for doc_id, ids in encoded.items()}
