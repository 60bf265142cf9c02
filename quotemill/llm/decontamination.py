"""Finding test items in training documents, also where they were edited or reworded in part.

Rare word n-grams of the items are *seeds*. The passage around a seed in a document is joined to
the items that have the seed, and each such pair is scored by Smith-Waterman alignment of words.

The corpus is scanned twice, to count the seeds and to cut out the passages, and never shuffled. A
Bloom filter of bounded size stands in for the seeds there, so the benchmark may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.batches import (
    Batches,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    broadcast_with_code,
    split_batches_by_size,
)
from quotemill.llm.documents import (
    KEY_TYPE,
    CorpusLookup,
    keyed_rows,
    keyed_texts,
    store,
    text_or_empty,
)
from quotemill.llm.words import HashedWords
from quotemill.operators.joins import get_shuffle_partitions

# What an alignment gains for an equal word, and loses for a changed, added or missing one.
MATCH_SCORE = 2
EDIT_PENALTY = 1

# A filter gets this many bits per seed, up to 2 ** 28 in all, and is probed at these hash bits.
_FILTER_BITS_PER_SEED = 128
_MAX_FILTER_BITS_LOG2 = 28
_PROBE_SHIFTS = (36, 18, 0)

_SEED_TEXT_SCHEMA = "seed BIGINT, text_hash BIGINT"


class LeakDetectionConfig(NamedTuple):
    """What counts as a copy of an item, and which of its n-grams are rare enough to seek it by.

    An alignment must score as much as a verbatim ``min_share`` of the item would. A run of
    ``enough_words`` always does. One under ``fewest_words`` never does, unless it is the item.

    An n-gram is common if over ``common_share`` of the distinct texts, and over ``common_docs``,
    have it. A leak that is widespread makes its n-grams common, so an item gives up no more than a
    quarter of those in the corpus, and never the rarest of a stretch that is long enough to count.

    A common n-gram that over ``template_items`` different items share belongs to their prompt
    template, which singles out no item and gives no seeds. But where wording that is shared so
    widely makes up ``min_share`` of an item, such as a passage with many questions on it, it is the
    item's content and is sought like any other.
    """

    seed_words: int = 3
    min_share: float = 0.5
    enough_words: int = 13
    fewest_words: int = 8
    common_share: float = 1e-4
    common_docs: int = 10
    template_items: int = 100

    def least_score(self, n_words: Column) -> Column:
        """The score from which an alignment is a copy of an item of ``n_words``."""
        words = F.greatest(n_words * self.min_share, F.lit(self.fewest_words))
        return MATCH_SCORE * F.least(words, n_words, F.lit(self.enough_words))

    def shortest_run(self, n_words: int) -> int:
        """The fewest verbatim words of an item of ``n_words`` that reach :meth:`least_score`."""
        words = max(ceil(n_words * self.min_share), self.fewest_words)
        return min(words, n_words, self.enough_words)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """``(doc_id, item_id, similarity, start_word, end_word)`` per document and item that it holds.

    ``benchmark`` has ``item_id`` and ``text``. Case, punctuation and spacing are ignored.
    ``similarity`` is the best alignment's score as a share of a verbatim copy's, and the word
    positions say where it lies, the earliest on a tie. A verbatim copy, or an excerpt that is long
    enough to count, is always found, however many documents have it. So is an edited copy that
    leaves a rare n-gram intact, or over a quarter of those that the corpus has of the item. A
    template's n-grams count for none of this.

    Texts that are null or shorter than a seed match nothing, on either side. Null ids are reported
    as such. Repeated rows of either table are reported once. An empty table gives no rows.
    """
    return _find_leaks_by_key(docs, benchmark, rules).select(
        "key.doc_id", "item_id", "similarity", "start_word", "end_word"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """The rows in which :func:`find_leaks` finds nothing, with all their columns."""
    leaky = (
        _find_leaks_by_key(docs, benchmark, rules)
        .groupBy("key")
        .agg(F.max("n_rows").alias("n_rows"))
    )
    clean = CorpusLookup(leaky, "key", weight="n_rows").join(keyed_rows(docs), "anti")
    return clean.select("row.*")


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """The score of the best local alignment, and its start and end in ``passage``."""
    # A cell holds its score times `unit` plus its start, so that maxima carry the start along.
    unit = len(passage) + 1
    fresh = np.arange(unit)
    slope = fresh * (EDIT_PENALTY * unit)
    row, best = fresh, fresh.copy()
    for word in item:
        steps = np.where(passage == word, MATCH_SCORE * unit, -EDIT_PENALTY * unit)
        reached = np.maximum(row - EDIT_PENALTY * unit, fresh)
        np.maximum(reached[1:], row[:-1] + steps, out=reached[1:])
        row = np.maximum.accumulate(reached + slope) - slope
        np.maximum(best, row, out=best)
    end = int((best // unit).argmax())
    return *divmod(int(best[end]), unit), end


def _find_leaks_by_key(
    docs: DataFrame, benchmark: DataFrame, rules: LeakDetectionConfig
) -> DataFrame:
    """:func:`find_leaks` by ``key``, with the ``n_rows`` that have it."""
    texts = keyed_texts(docs)
    items = store(_prepare_benchmark_items(benchmark, rules.seed_words))
    seeds = CorpusLookup(_find_rare_seeds(texts, items, rules), "seed", weight="n_docs")
    # An alignment that skips more words than its matches can pay for has no positive score.
    longest = items.select(F.max(F.size("item_words"))).first()[0] or 1
    reach = longest * (1 + MATCH_SCORE // EDIT_PENALTY)
    found = _extract_candidate_passages(
        texts, _build_bloom_filter(seeds.table), rules.seed_words, reach
    )
    identity = F.struct(
        F.xxhash64("words").alias("hash"), F.xxhash64("seeds").alias("check")
    )
    found = store(found.withColumn("passage", identity))

    # Copies of a passage are aligned once.
    passages = store(found.select("passage", "words", "seeds").distinct())
    hits = seeds.join(passages.select("passage", F.explode("seeds").alias("seed")))
    pairs = store(hits.select("passage", "item").distinct())
    popularity = pairs.groupBy("item").agg(F.count("*").alias("n_pairs"))
    met = CorpusLookup(
        items.drop("seeds").join(popularity, "item"), "item", weight="n_pairs"
    )
    work = met.join(pairs.join(passages.drop("seeds"), "passage"))
    aligned = work.repartition(get_shuffle_partitions(work), "passage", "item").select(
        "passage",
        "item",
        "item_id",
        F.size("item_words").alias("n_words"),
        _align_words(F.col("item_words"), F.col("words")).alias("best"),
    )
    copies = aligned.filter(F.col("best.score") >= rules.least_score(F.col("n_words")))

    places = found.groupBy("passage", "key", "first_word").agg(
        F.count("*").alias("n_rows")
    )
    spread = found.groupBy("passage").agg(F.count("*").alias("n_places"))
    placed = CorpusLookup(
        copies.join(spread, "passage"), "passage", weight="n_places"
    ).join(places)
    ranked = F.struct(
        -F.col("best.score"),
        (F.col("first_word") + F.col("best.end")).alias("end_word"),
        (F.col("first_word") + F.col("best.start")).alias("start_word"),
        (F.col("best.score") / (MATCH_SCORE * F.col("n_words"))).alias("similarity"),
    )
    best = placed.groupBy("key", "item", "item_id").agg(
        F.min(ranked).alias("best"), F.max("n_rows").alias("n_rows")
    )
    return best.select("key", "item_id", "n_rows", "best.*")


def _prepare_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """``(item_id, item_words, seeds, item)``, where ``item`` numbers the distinct rows."""

    def split(batches: Batches) -> Iterator[Sequence]:
        for batch in split_batches_by_size(batches):
            words = HashedWords.of(batch["text"])
            yield batch["item_id"], words.as_lists(), words.ngrams(
                seed_words
            ).as_lists()

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, item_words ARRAY<BIGINT>, seeds ARRAY<BIGINT>"
    items = map_batches(
        benchmark.select("item_id", text_or_empty()).distinct(), split, schema
    )
    return items.withColumn("item", F.monotonically_increasing_id())


def _find_rare_seeds(
    texts: DataFrame, items: DataFrame, rules: LeakDetectionConfig
) -> DataFrame:
    """``(seed, item, n_docs)`` for the n-grams that items keep and that some document has."""
    grams = items.select(
        "item",
        F.xxhash64("item_words").alias("wording"),
        F.size("item_words").alias("n_words"),
        "seeds",
    ).select("item", "wording", "n_words", F.posexplode("seeds").alias("at", "seed"))
    known = _build_bloom_filter(grams)

    def count(batches: Batches) -> Iterator[Sequence]:
        for batch in split_batches_by_size(batches):
            ngrams = HashedWords.of(batch["text"]).ngrams(rules.seed_words)
            hits = _probe_bloom_filter(known.value, ngrams.hashes)
            rows = np.searchsorted(ngrams.offsets, hits, "right") - 1
            seeds = ngrams.hashes[hits].view(np.int64)
            holders = batch["text_hash"].take(rows)
            table = pa.table({"seed": seeds, "text_hash": holders})
            distinct = table.group_by(table.column_names, use_threads=False).aggregate(
                []
            )
            yield distinct["seed"].to_numpy(), distinct["text_hash"].to_numpy()
            # Under the null seed, all texts are counted.
            yield pa.nulls(batch.num_rows), batch["text_hash"]

    held = map_batches(texts.select("key.text_hash", "text"), count, _SEED_TEXT_SCHEMA)
    in_docs = store(
        held.groupBy("seed").agg(F.count_distinct("text_hash").alias("n_docs"))
    )
    n_texts = in_docs.select(F.max("n_docs")).first()[0] or 0
    is_rare = F.col("n_docs") <= max(rules.common_share * n_texts, rules.common_docs)
    in_items = grams.groupBy("seed").agg(F.count_distinct("wording").alias("n_items"))
    counted = grams.join(
        in_items.join(in_docs, "seed", "left").fillna(0, "n_docs"), "seed"
    )
    gram = F.struct("at", "seed", "n_docs", "n_items", is_rare.alias("is_rare"))
    by_item = counted.groupBy("item", "n_words").agg(
        F.collect_list(gram).alias("grams")
    )

    def choose(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            kept = []
            for n_words, item in zip(batch["n_words"].to_pylist(), batch["grams"]):
                columns = (
                    field.to_numpy(zero_copy_only=False)
                    for field in item.values.flatten()
                )
                kept.append(item.values.take(_select_seeds(rules, n_words, *columns)))
            owners = batch["item"].to_numpy().repeat([len(seeds) for seeds in kept])
            seeds = pa.concat_arrays(kept)
            yield seeds.field("seed"), owners, seeds.field("n_docs")

    return map_batches(by_item, choose, "seed BIGINT, item BIGINT, n_docs BIGINT")


def _select_seeds(
    rules: LeakDetectionConfig,
    n_words: int,
    at: np.ndarray,
    seeds: np.ndarray,
    n_docs: np.ndarray,
    n_items: np.ndarray,
    is_rare: np.ndarray,
) -> np.ndarray:
    """Which of an item's n-grams, that start ``at`` these words, to seek it by."""
    is_shared = n_items > rules.template_items
    shared_words = np.unique(at[is_shared, None] + np.arange(rules.seed_words))
    is_content = len(shared_words) >= min(rules.min_share, 1) * n_words
    own = np.flatnonzero((n_docs > 0) & (is_rare | ~is_shared | is_content))

    _, firsts, inverse = np.unique(seeds[own], return_index=True, return_inverse=True)
    order = n_docs[own[firsts]].argsort(kind="stable")
    rarest_first = own[firsts[order]]
    n_found = len(order)
    is_kept = is_rare[rarest_first] | (np.arange(n_found) < n_found - n_found // 4)

    ranks = np.full(len(at), n_found)
    ranks[at[own]] = order.argsort()[inverse]
    stretch = max(rules.shortest_run(n_words) - rules.seed_words + 1, 1)
    rarest = sliding_window_view(ranks, stretch).min(axis=1)
    is_kept[rarest[rarest < n_found]] = True
    return rarest_first[is_kept]


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    """A Bloom filter of the column ``seed``, of 32 MiB at most."""
    n_bits = min(
        ((seeds.count() + 1) * _FILTER_BITS_PER_SEED).bit_length(),
        _MAX_FILTER_BITS_LOG2,
    )
    probes = (F.shiftrightunsigned("seed", shift) for shift in _PROBE_SHIFTS)
    bits = F.array(*(probe.bitwiseAND((1 << n_bits) - 1) for probe in probes))
    cells = seeds.select(F.explode(bits).alias("bit")).groupBy(F.shiftright("bit", 6))
    filled = cells.agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))")).toArrow()
    places, values = (column.to_numpy() for column in filled.columns)
    bloom = np.zeros(1 << (n_bits - 6), "<i8")
    bloom[places] = values
    return broadcast_with_code(seeds.sparkSession, bloom.view(np.uint8))


def _probe_bloom_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The positions of the hashes that may be in the filter."""
    positions = np.arange(len(hashes))
    for shift in _PROBE_SHIFTS:
        bits = (hashes >> shift).view(np.int64) & (8 * len(bloom) - 1)
        passed = np.flatnonzero(bloom[bits >> 3] >> (bits.astype(np.uint8) & 7) & 1)
        positions = positions[passed]
        hashes = hashes[passed]
    return positions


def _extract_candidate_passages(
    texts: DataFrame, known: Broadcast, seed_words: int, reach: int
) -> DataFrame:
    """``(key, first_word, words, seeds)``: the words within ``reach`` of seeds that lie close."""

    def cut(batches: Batches) -> Iterator[Sequence]:
        for batch in split_batches_by_size(batches):
            words = HashedWords.of(batch["text"])
            ngrams = words.ngrams(seed_words)
            hits = _probe_bloom_filter(known.value, ngrams.hashes)
            rows = np.searchsorted(ngrams.offsets, hits, "right") - 1
            positions = hits - ngrams.offsets[rows]
            bounds = np.append(run_starts(hits - positions % (2 * reach)), len(hits))
            rows = rows[bounds[:-1]]
            starts = np.maximum(positions[bounds[:-1]] - reach, 0)
            lengths = (
                np.minimum(positions[bounds[1:] - 1] + reach, words.counts()[rows])
                - starts
            )
            around = words.hashes[concat_ranges(words.offsets[rows] + starts, lengths)]
            yield (
                batch["key"].take(rows),
                starts,
                HashedWords(around, lengths_to_offsets(lengths)).as_lists(),
                HashedWords(ngrams.hashes[hits], bounds).as_lists(),
            )

    schema = (
        f"key {KEY_TYPE}, first_word BIGINT, words ARRAY<BIGINT>, seeds ARRAY<BIGINT>"
    )
    return map_batches(texts, cut, schema)


def _align_words(item_words: Column, words: Column) -> Column:
    """:func:`smith_waterman` on two columns, as a struct of ``score``, ``start`` and ``end``."""

    def as_arrays(lists: pa.Array) -> Iterator[np.ndarray]:
        flat = lists.flatten().to_numpy()
        offsets = lengths_to_offsets(pc.list_value_length(lists).to_numpy())
        return (flat[start:stop] for start, stop in pairwise(offsets))

    @F.arrow_udf("score BIGINT, start BIGINT, end BIGINT")
    def align(items: pa.Array, passages: pa.Array) -> pa.Array:
        results = list(map(smith_waterman, as_arrays(items), as_arrays(passages)))
        return pa.array(
            results, pa.struct(dict.fromkeys(("score", "start", "end"), pa.int64()))
        )

    # Marked so, it is not evaluated a second time for the filter on its result.
    return align.asNondeterministic()(item_words, words)
