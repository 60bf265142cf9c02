"""Inverted index, phrase matching and BM25 search. Quotes must have a unique ``line_id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill import filesystem
from quotemill.functions.words import distinct_words
from quotemill.operators.counts import count_by
from quotemill.operators.joins import LookupTable, get_shuffle_partitions
from quotemill.operators.quotes import (
    with_optimizer_barrier,
    tokenize,
    words_in_context,
)
from quotemill.operators.ranking import by_score, top_per_group
from quotemill.workspace import materialize_with_totals, run_concurrently

INDEX_SCHEMA = "word STRING, line_id BIGINT, author STRING, n INT, positions ARRAY<INT>, bucket INT"

# Marker file that stores the number of buckets in an index.
_BUCKET_COUNT_FILE = "_BUCKETS"


def word_positions(quotes: DataFrame) -> DataFrame:
    """Return ``(word, line_id, author, n, positions)``, with 1-based positions in each quote.

    Each quote's words are sorted within the row to avoid a shuffle. The occurrences of a word then
    form a contiguous run, and the array is sliced at the run boundaries.
    """
    occurrences = F.col("uses")

    def with_position(word: Column, index: Column) -> Column:
        return F.struct(word.alias("word"), (index + 1).alias("at"))

    def end_of_run(occurrence: Column, index: Column) -> Column:
        return F.when(
            ~occurrence["word"].eqNullSafe(F.get(occurrences, index + 1)["word"]),
            index + 1,
        )

    sorted_occurrences = F.sort_array(F.transform("words", with_position))
    runs = (
        tokenize(quotes, "quote_text", "line_id", "author")
        .select(
            "line_id",
            "author",
            with_optimizer_barrier(sorted_occurrences).alias("uses"),
        )
        .withColumn(
            "ends",
            with_optimizer_barrier(
                F.array_compact(F.transform(occurrences, end_of_run))
            ),
        )
        .select("*", F.posexplode("ends").alias("run", "end"))
    )
    start = F.zeroifnull(F.get("ends", F.col("run") - 1))
    n = F.col("end") - start
    positions = F.slice(occurrences, start + 1, n)["at"]
    return runs.select(
        occurrences[start]["word"].alias("word"),
        "line_id",
        "author",
        n.alias("n"),
        positions.alias("positions"),
    )


def write_position_index(
    quotes: DataFrame, index_dir: str, n_buckets: int | None = None
) -> None:
    """Write a positional inverted index of the quotes, overwriting any existing index.

    The index is partitioned by word hash bucket. The bucket count defaults to the number of shuffle
    partitions, clamped to between 16 and 256. Each file is sorted by word, so a lookup reads one
    partition and Parquet statistics skip most of it. Each bucket is salted across an eighth of the
    tasks to prevent skew from frequent words.
    """
    n_partitions = get_shuffle_partitions(quotes)
    n_buckets = n_buckets or min(max(n_partitions, 16), 256)
    n_salts = max(n_partitions // 8, 1)
    partition_id = F.pmod(
        F.col("bucket") * n_salts + F.pmod(F.hash("line_id"), n_salts), n_partitions
    )
    postings = (
        word_positions(quotes)
        .withColumn("bucket", _word_bucket(F.col("word"), n_buckets))
        .repartitionById(n_partitions, partition_id)
        .sortWithinPartitions("bucket", "word", "line_id")
    )
    writer = postings.write.option("partitionOverwriteMode", "static")
    writer.parquet(index_dir, mode="overwrite", partitionBy="bucket")
    filesystem.write_marker(
        quotes.sparkSession, f"{index_dir}/{_BUCKET_COUNT_FILE}", str(n_buckets)
    )


def read_position_index(
    spark: SparkSession, index_dir: str, word: str | None = None
) -> DataFrame:
    """Read ``(word, line_id, author, n, positions)``, optionally filtered to one ``word``."""
    n_buckets = filesystem.read_marker(spark, f"{index_dir}/{_BUCKET_COUNT_FILE}")
    if n_buckets is None:
        raise FileNotFoundError(f"{index_dir} holds no complete index")
    index = spark.read.schema(INDEX_SCHEMA).parquet(filesystem.escape_glob(index_dir))
    if word is not None:
        bucket_filter = F.col("bucket") == _word_bucket(F.lit(word), int(n_buckets))
        index = index.filter(bucket_filter & (F.col("word") == word))
    return index.drop("bucket")


def _word_bucket(word: Column, n_buckets: int) -> Column:
    return F.pmod(F.hash(word), n_buckets)


def find_phrase_matches(
    quotes: DataFrame, phrases: DataFrame, context_words: int = 3
) -> DataFrame:
    """Find every position where the words of a ``(phrase_id, phrase_text)`` row occur in sequence.

    Each position yields one candidate per distinct length of the phrases that start with its word,
    regardless of how many such phrases there are.
    """
    tokenized_phrases = tokenize(phrases, "phrase_text", "phrase_id").filter(
        F.size("words") > 0
    )
    by_first_word = tokenized_phrases.select(
        F.col("words")[0].alias("word"), F.size("words").alias("length")
    ).distinct()
    by_text = tokenized_phrases.select(
        F.array_join("words", " ").alias("text"), "phrase_id"
    )
    length_lookup, text_lookup = run_concurrently(
        quotes.sparkSession,
        lambda: LookupTable(by_first_word, "word", longest=F.max("length")),
        lambda: LookupTable(by_text, "text"),
    )

    index = F.col("index")
    n_before = F.least(index, F.lit(context_words))
    lookahead = (length_lookup.totals["longest"] or 0) + context_words
    occurrences = words_in_context(quotes, "line_id", "author").select(
        "word",
        "line_id",
        (index + 1).alias("word_position"),
        "author",
        _join_word_slice("words", index - n_before, n_before).alias("words_before"),
        F.slice("words", index + 1, lookahead).alias("ahead"),
    )
    candidates = length_lookup.join(occurrences).filter(
        F.col("length") <= F.size("ahead")
    )
    matches = text_lookup.join(
        candidates.withColumn(
            "text", _join_word_slice("ahead", F.lit(0), F.col("length"))
        )
    )
    words_after = _join_word_slice(
        "ahead", F.col("length"), F.lit(context_words)
    ).alias("words_after")
    return matches.select(
        "phrase_id", "line_id", "word_position", "author", "words_before", words_after
    )


def _join_word_slice(words_col: str, offset: Column, length: Column) -> Column:
    return F.array_join(F.slice(words_col, offset + 1, length), " ")


def search_bm25(
    quotes: DataFrame, phrases: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return the top ``k`` quotes by Okapi BM25 for each ``(phrase_id, phrase_text)`` row."""
    terms = phrases.select(
        "phrase_id", F.explode(distinct_words("phrase_text")).alias("word")
    )
    term_lookup = LookupTable(
        terms.select("word", F.col("word").alias("term")).distinct(), "word"
    )

    # Also keep each quote's first word so that corpus statistics can be computed in the same pass.
    occurrences = words_in_context(quotes, "line_id").select(
        "line_id",
        "word",
        F.size("words").alias("length"),
        (F.col("index") == 0).alias("is_first"),
    )
    filtered = term_lookup.join(occurrences, "left").filter(
        F.col("term").isNotNull() | F.col("is_first")
    )
    postings, totals = materialize_with_totals(
        filtered.groupBy("line_id", "length", F.col("term").alias("word")).agg(
            F.count("*").alias("n"), F.bool_or("is_first").alias("is_first")
        ),
        n_quotes=F.count_if("is_first"),
        mean_length=F.avg(F.when(F.col("is_first"), F.col("length"))),
    )
    postings = postings.filter(F.col("word").isNotNull())

    tf, doc_freq = F.col("n"), F.col("n_holding")
    idf = F.ln(1 + (totals["n_quotes"] - doc_freq + 0.5) / (doc_freq + 0.5))
    saturated_tf = (
        (k1 + 1)
        * tf
        / (tf + k1 * (1 - b + b * F.col("length") / totals["mean_length"]))
    )
    term_doc_freqs = terms.join(count_by(postings, "word", name="n_holding"), "word")
    scores = (
        LookupTable(term_doc_freqs, "word", weight="n_holding")
        .join(postings)
        .groupBy("phrase_id", "line_id")
        .agg(F.sum(idf * saturated_tf).alias("score"))
    )
    top_hits = top_per_group(
        scores, "phrase_id", [by_score("score"), "line_id"], k, "hit_rank"
    )
    return top_hits.select("phrase_id", "line_id", "hit_rank", "score")
