"""Approximate nearest-neighbour search over author vocabularies.

To avoid comparing all authors who share a word, each author's highest-weighted words are looked up
in truncated posting lists (champion lists). The top candidates are then scored exactly, so every
reported cosine is exact, but a true neighbour can be missed. Quality is measured against an exact
search for a sample of authors. While it is below the target, the search is widened for the authors
with the most to gain, and only their new candidates are scored. At full width the search is exact.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.counts import count_by
from quotemill.operators.joins import LookupTable
from quotemill.operators.ranking import top_per_group
from quotemill.operators.sizing import scoped_parallelism
from quotemill.operators.vectors import AuthorVectors
from quotemill.workspace import materialize, run_concurrently

logger = logging.getLogger(__name__)

# Standard errors subtracted from the sampled quality, for a one-sided 99% confidence bound.
_Z_SCORE = 2.33

# Skew threshold: an author matched by more others than this is salted across several tasks.
_SUITORS_PER_TASK = 50_000

# For task sizing, one vector entry costs about as much as this many bytes of text.
_BYTES_PER_ENTRY = 16

# Repeated use of a word suggests further shared words, so champion lists are ranked by weight
# times a power of the count. Above this many authors, prolific authors would displace the close
# matches, so the exponent decays from one towards ``_MIN_POWER``.
_UNCROWDED_AUTHORS = 10_000
_MIN_POWER = 0.25

_Batches = Iterator[pa.RecordBatch]


def similar_authors(
    counts: DataFrame,
    k: int = 5,
    min_quality: float = 0.93,
    n_sampled: int = 256,
    width: int = 16,
) -> DataFrame:
    """Return up to ``k`` neighbours per author as ``(author, neighbour, neighbour_rank, cosine)``.

    With 99% confidence, based on a random sample of ``n_sampled`` authors, the returned cosines sum
    to at least ``min_quality`` times the sum for all authors' true neighbours. ``width`` is the
    initial length of the champion lists.
    """
    vectors = AuthorVectors(counts, F.ln)
    entries = vectors.entries
    authors = vectors.authors
    sample_df = (
        authors.table.orderBy(F.xxhash64("author")).limit(n_sampled).select("id")
    )
    sample_ids = [row.id for row in sample_df.collect()]
    is_sampled = F.col("id").isin(sample_ids)

    def sum_sample_cosines(neighbours: DataFrame) -> np.ndarray:
        sums = dict(
            neighbours.filter(is_sampled).groupBy("id").agg(F.sum("cosine")).collect()
        )
        return np.array([sums.get(author_id, 0.0) for author_id in sample_ids])

    with scoped_parallelism(counts.sparkSession, entries.count() * _BYTES_PER_ENTRY):
        exact_sums, search = run_concurrently(
            counts.sparkSession,
            lambda: sum_sample_cosines(_exact_top_k_neighbours(sample_ids, entries, k)),
            lambda: _SearchState(vectors, k, width),
        )
        while True:
            bound = ratio_lower_bound(
                sum_sample_cosines(search.found), exact_sums, authors.n_rows
            )
            logger.info("%.3f of the best cosines are assured", bound)
            if bound >= min_quality or not search.widen():
                break

    with_names = authors.join(authors.join(search.found), suffix="_other")
    return with_names.select(
        "author", F.col("author_other").alias("neighbour"), "neighbour_rank", "cosine"
    )


def ratio_lower_bound(approx: np.ndarray, exact: np.ndarray, n_total: int) -> float:
    """Return a lower confidence bound on the ratio of two sums, sampled from ``n_total`` terms."""
    if not exact.any():
        return 1.0
    n, ratio = len(exact), approx.sum() / exact.sum()
    variance = (
        (1 - n / n_total) * n / max(n - 1, 1) * np.square(approx - ratio * exact).sum()
    )
    return round(ratio - _Z_SCORE * sqrt(variance) / exact.sum(), 9)


class _SearchState:
    """Tracks each author's search width, all scored pairs, and the current top k (``found``)."""

    def __init__(self, vectors: AuthorVectors, k: int, width: int):
        self._entries = vectors.entries
        self._authors = vectors.authors
        self._k = k
        self._widest = width
        self._widths = self._authors.table.select(
            "id", "size", F.lit(width).alias("width")
        )
        self._compared: DataFrame | None = None
        self._compare(self._entries.withColumn("width", F.lit(width)))

    def widen(self) -> bool:
        """Triple the search width for up to half the authors. Return False if none can improve."""
        gains = materialize(self._hopes())
        skip_fraction = max(1 - self._authors.n_rows / 2 / max(gains.count(), 1), 0.0)
        cutoff = gains.approxQuantile("hope", [skip_fraction], 0.01)
        if not cutoff:
            return False
        selected = gains.filter(F.col("hope") >= cutoff[0]).withColumn(
            "width", 3 * F.col("width")
        )
        widened = LookupTable(selected.drop("hope"), "id", weight="size")
        self._widths = materialize(
            widened.join(self._widths, "anti").unionByName(widened.table)
        )
        self._widest = widened.table.agg(F.max("width")).first()[0]
        self._compare(widened.join(self._entries))
        return True

    def _hopes(self) -> DataFrame:
        """Return the widths and potential gain per unit of work (``hope``) of improvable authors.

        The norm of a vector's unexplored part is an upper bound on the cosine of any unseen match.
        """
        entries = LookupTable(self._widths, "id", weight="size").join(self._entries)
        sq_weight = F.col("weight") * F.col("weight")
        width = F.col("width")
        n_authors = F.col("n_authors")
        # If the posting lists hold more candidates than are scored, any word may be unexplored.
        is_truncated = F.sum(n_authors - 1) > F.greatest(
            F.lit(self._k), F.floor(width / 2)
        )
        unexplored = F.when(
            is_truncated | (F.count("*") > 2 * width), F.sum(sq_weight)
        ).otherwise(F.sum(F.when(n_authors > width, sq_weight).otherwise(0)))
        bounds = entries.groupBy("id", "size", "width").agg(
            F.sqrt(unexplored).alias("bound")
        )
        kth_best = self.found.filter(F.col("neighbour_rank") == self._k).select(
            "id", "cosine"
        )
        gain = (F.col("bound") - F.zeroifnull("cosine")) / width
        gains = bounds.join(kth_best, "id", "left").select(
            "id", "size", "width", gain.alias("hope")
        )
        return gains.filter(F.col("hope") > 0)

    def _compare(self, query_entries: DataFrame) -> None:
        """Score new candidates for ``query_entries`` (with a ``width``) and update ``found``."""
        scale_factor = max(self._authors.n_rows / _UNCROWDED_AUTHORS, 1)
        exponent = max(1 / scale_factor, _MIN_POWER)
        candidates = _matches(
            query_entries, self._entries, self._widest, self._k, exponent
        )
        pairs = _order_pairs_by_vocabulary_size(candidates, self._authors)
        if self._compared is not None:
            pairs = pairs.join(self._compared, ["id", "id_other"], "anti")
        new_scores = materialize(_exact_cosines(materialize(pairs), self._entries))
        self._compared = (
            new_scores if self._compared is None else self._compared.union(new_scores)
        )
        directions = F.array(
            F.struct("id", "id_other"),
            F.struct(F.col("id_other").alias("id"), F.col("id").alias("id_other")),
        )
        symmetric_pairs = self._compared.select(F.inline(directions), "cosine")
        self.found = materialize(_best(symmetric_pairs, self._k))


def _alias_as_other(entries: DataFrame) -> DataFrame:
    return entries.select(
        "word_id", F.col("id").alias("id_other"), F.col("weight").alias("weight_other")
    )


def _best(pairs: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        pairs, "id", [F.desc("cosine"), "id_other"], k, "neighbour_rank"
    )


def _exact_top_k_neighbours(
    query_ids: list[int], entries: DataFrame, k: int
) -> DataFrame:
    """Return the exact top ``k`` neighbours by cosine for a bounded set of authors.

    A vector contained entirely in one batch is pruned before the shuffle unless it is in the task's
    running top ``k``. Only vectors that span batches have all their partial sums shuffled.
    """
    ids = np.array(query_ids, np.int64)

    def compute_dot_products(batches: _Batches) -> _Batches:
        top_k = np.zeros((len(ids), k))
        for batch in batches:
            other_ids, columns = np.unique(batch["id"].to_numpy(), return_inverse=True)
            is_complete = np.zeros(len(other_ids), bool)
            is_complete[columns] = (
                np.bincount(columns)[columns] == batch["n_entries"].to_numpy()
            )
            rows, queries, products = _posting_list_products(batch)
            sums = np.bincount(
                queries * len(other_ids) + columns[rows],
                products,
                len(ids) * len(other_ids),
            )
            sums = sums.reshape(len(ids), len(other_ids)).astype(float, copy=False)
            sums[ids[:, None] == other_ids] = 0

            prev_top_k = top_k
            top_k = np.sort(np.hstack([top_k, sums[:, is_complete]]))[:, -k:]
            is_top_k = (sums > prev_top_k[:, :1]) & (sums >= top_k[:, :1])
            query_idx, other_idx = np.where(is_complete, is_top_k, sums > 0).nonzero()
            arrays = [ids[query_idx], other_ids[other_idx], sums[query_idx, other_idx]]
            yield pa.record_batch(arrays, ["id", "id_other", "cosine"])

    position = F.array_position(F.lit(query_ids).cast("array<bigint>"), F.col("id")) - 1
    postings = _lists(
        entries.filter(F.col("id").isin(query_ids)).withColumn("id", position), "id"
    )
    joined = LookupTable(postings, "word_id", weight="n_users").join_stored(
        entries, "left"
    )
    partial_sums = joined.select(
        "id", "n_entries", "weight", "users", "weights"
    ).mapInArrow(compute_dot_products, "id BIGINT, id_other BIGINT, cosine DOUBLE")
    return _best(
        partial_sums.groupBy("id", "id_other").agg(F.sum("cosine").alias("cosine")), k
    )


def _lists(entries: DataFrame, order: str) -> DataFrame:
    """Build posting lists ``(word_id, n_users, users, weights)``, each sorted by ``order``.

    ``n_users`` is the word's total author count, including authors not in ``entries``.
    """
    posting = F.struct(F.col(order).alias("at"), "id", "weight")
    postings = entries.groupBy("word_id").agg(
        F.max("n_authors").alias("n_users"),
        F.sort_array(F.collect_list(posting)).alias("list"),
    )
    columns = {"users": F.col("list.id"), "weights": F.col("list.weight")}
    return postings.withColumns(columns).drop("list")


def _posting_list_products(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten the posting lists into arrays of row index, author and product of their weights."""
    rows = pc.list_parent_indices(batch["users"]).to_numpy()
    author_ids, weights = (
        batch[name].flatten().to_numpy() for name in ("users", "weights")
    )
    return rows, author_ids, batch["weight"].to_numpy()[rows] * weights


def _matches(
    query_entries: DataFrame,
    entries: DataFrame,
    max_width: int,
    k: int,
    exponent: float,
) -> DataFrame:
    """Generate candidate pairs ``(id, id_other)``, at a cost proportional to the query authors."""
    # Ranking by weight alone would fill the lists with authors of a single short quote.
    score_desc = (F.col("weight") * F.col("n") ** exponent).desc()
    champions = top_per_group(
        entries, "word_id", [score_desc, "id"], max_width, "place"
    )
    top_words = top_per_group(
        query_entries, "id", [F.desc("weight"), "word_id"], 2 * max_width, "place"
    )
    top_words = top_words.filter(F.col("place") <= 2 * F.col("width"))
    champion_lists, probes = run_concurrently(
        entries.sparkSession,
        lambda: LookupTable(_lists(champions, "place"), "word_id", weight="n_users"),
        lambda: materialize(top_words.select("id", "word_id", "weight", "width")),
    )

    def select_top_candidates(batches: _Batches) -> _Batches:
        for batch in _rebatch_by_author(batches):
            rows, author_ids, products = _posting_list_products(batch)
            ids, queries = np.unique(batch["id"].to_numpy(), return_inverse=True)
            other_ids, columns = np.unique(author_ids, return_inverse=True)
            pairs, cells = np.unique(
                queries[rows] * len(other_ids) + columns, return_inverse=True
            )
            pairs = pairs[
                np.lexsort([-np.bincount(cells, products), pairs // len(other_ids)])
            ]
            left, right = np.divmod(pairs, len(other_ids))
            not_self = ids[left] != other_ids[right]
            left, right = left[not_self], right[not_self]
            widths = batch["width"].to_numpy()[np.searchsorted(queries, left)]
            keep = np.arange(len(left)) - np.searchsorted(left, left) < np.maximum(
                widths // 2, k
            )
            yield pa.record_batch(
                [ids[left[keep]], other_ids[right[keep]]], ["id", "id_other"]
            )

    sliced_lists = (
        F.slice(name, 1, "width").alias(name) for name in ("users", "weights")
    )
    joined = champion_lists.join_gathered(probes, "id").sortWithinPartitions(
        "id", "word_id"
    )
    truncated = joined.select("id", "weight", "width", *sliced_lists)
    return truncated.mapInArrow(select_top_candidates, "id BIGINT, id_other BIGINT")


def _rebatch_by_author(batches: _Batches) -> _Batches:
    """Rebatch input sorted by ``id`` so that no author's rows are split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        [batch] = pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
        ids = batch["id"].to_numpy()
        last_author_start = np.searchsorted(ids, ids[-1])
        if last_author_start:
            yield batch.slice(0, last_author_start)
        pending = [batch.slice(last_author_start)]
    yield from pending


def _order_pairs_by_vocabulary_size(
    pairs: DataFrame, authors: LookupTable
) -> DataFrame:
    """Deduplicate pairs as ``(size, id, id_other)``, with the smaller vocabulary first."""
    sized = authors.join(authors.join(pairs), suffix="_other")
    sides = (
        F.struct("size", "id"),
        F.struct(F.col("size_other").alias("size"), F.col("id_other").alias("id")),
    )
    ordered = sized.select(
        F.least(*sides).alias("own"), F.greatest(*sides)["id"].alias("id_other")
    )
    return ordered.select("own.*", "id_other").distinct()


def _exact_cosines(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute the exact cosine of each pair, expanding only the shorter vector.

    Skewed ``id_other`` keys are salted: their vectors are replicated to spread the join over tasks.
    """
    skewed_counts = count_by(pairs, "id_other").filter(F.col("n") > _SUITORS_PER_TASK)
    skewed_keys = LookupTable(skewed_counts, "id_other", weight="n")
    n_salts = F.coalesce(F.ceil(F.col("n") / _SUITORS_PER_TASK), F.lit(1))
    salted = skewed_keys.join(pairs, "left").withColumn(
        "copy", F.pmod(F.hash("id"), n_salts)
    )
    pair_lookup = LookupTable(
        salted.select("id", "id_other", "size", "copy"), "id", weight="size"
    )
    pair_entries = pair_lookup.join_stored(entries.select("id", "word_id", "weight"))
    replicated = skewed_keys.join(_alias_as_other(entries), "left")
    replicated = replicated.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    # The join key is unique on the replicated side, so the hash tables are balanced across tasks.
    joined = pair_entries.join(
        replicated.hint("shuffle_hash"), ["id_other", "word_id", "copy"]
    )
    product = F.col("weight") * F.col("weight_other")
    return joined.groupBy("id", "id_other").agg(F.sum(product).alias("cosine"))
