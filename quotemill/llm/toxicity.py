"""Score documents for toxicity with a weighted lexicon, and train the lexicon from labels."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import Batches, map_batches, split_batches_by_size
from quotemill.llm.documents import store, text_or_empty
from quotemill.llm.lexicon import (
    ALLOWED_PHRASES,
    STEM_WILDCARD,
    LexiconMatcher,
    normalize_words,
    entries_overlap,
)
from quotemill.llm.words import HashedWords

MAX_EXAMPLES = 30_000
MAX_ENTRIES = 1_000

_STEM_LENGTHS = range(3, 11)

# Examples are deduplicated by a MinHash over word n-grams of this length.
_NEAR_DUPLICATE_WORDS = 5

# Minimum marginal gain to select an entry; 1.0 equals one fully covered toxic example.
_MIN_GAIN = 1.0

# Penalty for a hit in a non-toxic example, relative to the reward for a hit in a toxic one.
_FALSE_POSITIVE_COST = 2.0


class ToxicityModel(NamedTuple):
    """A lexicon with per-entry ``weights`` and a logistic curve mapping hit density to a score.

    Density is the total weight of hits per thousand words. The score is the logistic function of
    ``bias + slope * ln(1 + density)``; with the defaults, it crosses 0.5 at a density of about 2.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWED_PHRASES
    bias: float = -4.0
    slope: float = 3.5

    def score(self) -> Column:
        """Return a score between 0 and 1, computed from the full ``text`` column only.

        Null or empty texts have no hits and get the lowest score. No shuffle is required.
        """
        entries = sorted(self.weights, key=self.weights.get, reverse=True)
        weights = [self.weights[entry] for entry in entries]

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = LexiconMatcher(entries, self.exceptions)
            for texts in batches:
                totals, n_words = np.zeros((2, len(texts)))
                for row, text in enumerate(texts):
                    words = normalize_words(text.as_py())
                    totals[row] = sum(
                        weights[entry_id] for entry_id in matcher.hits(words)
                    )
                    n_words[row] = len(words)
                yield pa.array(
                    _logistic(self.bias + self.slope * _log_density(totals, n_words))
                )

        return score(F.make_valid_utf8(text_or_empty()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows scoring below ``threshold``, preserving all columns and duplicate rows."""
    return docs.filter(model.score() < threshold)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = ALLOWED_PHRASES,
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
) -> ToxicityModel:
    """Fit the lexicon entries, weights and logistic curve from ``(doc_id, toxic)`` labels.

    Up to ``max_examples`` documents are sampled by hash, and their words and stems are counted in
    Spark. Only hit counts for the top ``max_entries`` candidates are collected to the driver, at
    one byte per example and entry. Entries are then selected greedily for as long as they cover
    toxic examples that earlier entries do not.

    Label rows containing a null are ignored, and an ID with conflicting labels counts as toxic.
    Without toxic examples the lexicon is empty. A text with no hits always scores below 0.5.
    """
    examples = store(_sample_training_examples(docs, labels, max_examples))
    candidates = _rank_candidates(examples, max_entries)
    counts, n_words, is_toxic = _count_hits(examples, candidates, exceptions)
    selected = _select_entries(candidates, counts, n_words, is_toxic)
    counts = counts[selected]
    # Weight each entry by its precision, smoothed to discount entries with few examples.
    weights = np.count_nonzero(counts[:, is_toxic], axis=1) / (
        np.count_nonzero(counts, axis=1) + 1
    )
    totals = sum(
        (weight * row for weight, row in zip(weights, counts)), np.zeros(len(is_toxic))
    )
    bias, slope = _fit_logistic_regression(_log_density(totals, n_words), is_toxic)
    lexicon = {
        candidates[entry_id]: weight
        for entry_id, weight in zip(selected, weights.tolist())
    }
    return ToxicityModel(lexicon, exceptions, bias, slope)


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _log_density(totals: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.log1p(1000 * totals / np.maximum(n_words, 1))


def _hit_strength(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Map hit counts to evidence from 0 to 1, discounting isolated hits in long texts."""
    return counts / (counts + (1 + n_words / 100))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample normalized ``(family, toxic, text)`` rows, deduplicated so copies don't skew gains."""
    valid_labels = labels.select("doc_id", "toxic").dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    unique_docs = labelled.groupBy("doc_id", "toxic").agg(
        F.min(text_or_empty()).alias("text")
    )

    def normalize_and_hash(batches: Batches) -> Iterator[Sequence]:
        for batch in split_batches_by_size(batches):
            normalized = pa.array(
                [" ".join(normalize_words(text)) for text in batch["text"].to_pylist()]
            )
            words = HashedWords.of(normalized)
            ngrams = words.ngrams(_NEAR_DUPLICATE_WORDS)
            yield np.where(ngrams.counts(), ngrams.min_hash(), words.min_hash()), batch[
                "toxic"
            ], normalized

    hashed_df = map_batches(
        unique_docs, normalize_and_hash, "family BIGINT, toxic BOOLEAN, text STRING"
    )
    return hashed_df.groupBy("family", "toxic").agg(F.min("text").alias("text"))


def _rank_candidates(examples: DataFrame, max_entries: int) -> list[str]:
    """Return the words and stems most indicative of toxicity, scored independently, best first."""

    def compute_gains(batches: Batches) -> Iterator[Sequence]:
        for batch in split_batches_by_size(batches, 4 << 20):
            word_lists = pc.split_pattern(batch["text"], " ")
            row_ids = pc.list_parent_indices(word_lists).to_numpy()
            words = word_lists.flatten()
            n_words = pc.list_value_length(word_lists).to_numpy()
            label_weights = np.where(
                batch["toxic"].to_numpy(zero_copy_only=False), 1, -_FALSE_POSITIVE_COST
            )
            for entries, entry_rows in _words_and_stems(words, row_ids):
                encoded = entries.dictionary_encode()
                pairs = (
                    encoded.indices.to_numpy().astype(np.int64) * batch.num_rows
                    + entry_rows
                )
                pairs, counts = np.unique(pairs, return_counts=True)
                entry_ids, entry_rows = np.divmod(pairs, batch.num_rows)
                gains = (
                    _hit_strength(counts, n_words[entry_rows])
                    * label_weights[entry_rows]
                )
                yield encoded.dictionary, np.bincount(entry_ids, gains)

    partial_gains = map_batches(examples, compute_gains, "entry STRING, gain DOUBLE")
    total_gains = partial_gains.groupBy("entry").agg(
        F.round(F.sum("gain"), 6).alias("gain")
    )
    candidates = total_gains.filter(F.col("gain") >= _MIN_GAIN)
    # Break ties in favor of the most specific entry: whole words before stems, then longest first.
    tie_breakers = F.col("entry").endswith(STEM_WILDCARD), -F.length("entry"), "entry"
    top_candidates = candidates.orderBy(F.desc("gain"), *tie_breakers).limit(
        max_entries
    )
    return [row.entry for row in top_candidates.collect()]


def _words_and_stems(
    words: pa.Array, row_ids: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the words, then their stems of each length, each paired with their row indices."""
    lengths = pc.utf8_length(words).to_numpy()
    yield words.filter(lengths > 0), row_ids[lengths > 0]
    for length in _STEM_LENGTHS:
        long_enough = lengths >= length
        words = words.filter(long_enough)
        row_ids = row_ids[long_enough]
        lengths = lengths[long_enough]
        stems = pc.utf8_slice_codeunits(words, 0, length)
        yield pc.binary_join_element_wise(stems, STEM_WILDCARD, ""), row_ids


def _count_hits(
    examples: DataFrame, entries: Sequence[str], exceptions: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the entry-by-example hit count matrix, and each example's word count and label."""

    def count_batches(batches: Batches) -> Iterator[Sequence]:
        matcher = LexiconMatcher(entries, exceptions)
        for batch in split_batches_by_size(batches):
            word_lists = [text.split() for text in batch["text"].to_pylist()]
            hits = (
                np.array(matcher.hits(words, nested=True), int) for words in word_lists
            )
            counts = (
                np.bincount(entry_ids, minlength=len(entries)) for entry_ids in hits
            )
            packed = [row.clip(max=255).astype(np.uint8).tobytes() for row in counts]
            yield batch["family"], batch["toxic"], list(map(len, word_lists)), packed

    schema = "family BIGINT, toxic BOOLEAN, n_words BIGINT, counts BINARY"
    table = map_batches(examples, count_batches, schema).toArrow()
    table = table.sort_by([("family", "ascending"), ("toxic", "ascending")])
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint8)
    counts_by_entry = counts.reshape(table.num_rows, len(entries)).T
    return counts_by_entry, table["n_words"].to_numpy(), table["toxic"].to_numpy()


def _select_entries(
    entries: Sequence[str],
    counts: np.ndarray,
    n_words: np.ndarray,
    is_toxic: np.ndarray,
) -> list[int]:
    """Greedily cover toxic examples with non-overlapping entries, penalizing false positives."""
    entry_ids, row_ids = np.nonzero(counts)
    strengths = _hit_strength(counts[entry_ids, row_ids], n_words[row_ids])
    residuals = np.where(is_toxic, 1.0, -_FALSE_POSITIVE_COST)
    is_eligible = np.ones(len(entries), bool)
    selected = []
    while is_eligible.any():
        gains = (
            np.bincount(entry_ids, strengths * residuals[row_ids], len(entries))
            * is_eligible
        )
        best = int(gains.argmax())
        if gains[best] < _MIN_GAIN:
            break
        selected.append(best)
        covered = (entry_ids == best) & is_toxic[row_ids]
        residuals[row_ids[covered]] *= 1 - strengths[covered]
        is_eligible &= [not entries_overlap(entry, entries[best]) for entry in entries]
    return selected


def _fit_logistic_regression(
    log_densities: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Fit ``(bias, slope)`` by Newton's method, with weak L2 regularization toward the defaults."""
    default_model = ToxicityModel({})
    params = prior = np.array([default_model.bias, default_model.slope])
    features = np.column_stack([np.ones(len(is_toxic)), log_densities])
    for _ in range(100):
        scores = _logistic(features @ params)
        gradient = features.T @ (scores - is_toxic) + (params - prior)
        step = np.linalg.solve(
            features.T * (scores * (1 - scores)) @ features + np.eye(2), gradient
        )
        params = params - step / max(1.0, np.abs(step).max())
    return min(float(params[0]), -1.0), max(float(params[1]), 0.0)
