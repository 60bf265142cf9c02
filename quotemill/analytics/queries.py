"""Analytics queries over the tables in ``data_dir``.

Unless a query names another table, it reads the valid lines of ``quote_lines``. Rankings break
ties by word or name in ascending byte order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.analytics import (
    audit,
    authors,
    phrases,
    search,
    sketches,
    spellings,
    vocabulary,
    word_sets,
)
from quotemill.operators import counts, profiles
from quotemill.operators.quotes import (
    select_as_quotes,
    deduplicate_records,
    word_occurrences,
)
from quotemill.sources.tables import read_quotes, read_table
from quotemill.workspace import scratch_path


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_as_quotes(
        read_table(spark, data_dir, "documents", spread=True), "source", "text"
    )


def _author_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.author_word_counts(read_quotes(spark, data_dir))


def table_quote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of ``quote_records`` per author.

    This is the quotes-per-author report for tabular input. Every row with an author is counted,
    regardless of its text. Returns ``(author, n)``.
    """
    return counts.quote_counts(
        select_as_quotes(read_table(spark, data_dir, "quote_records"))
    )


def table_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the ``documents`` that have a source.

    Tokenization handles text of any length, including line breaks. Returns ``(word, n)``.
    """
    return counts.word_counts(_read_documents(spark, data_dir))


def table_author_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word per source in ``documents``.

    Flat rows suit vocabularies that are too large for a profile. Returns ``(author, word, n)``.
    """
    return counts.author_word_counts(_read_documents(spark, data_dir))


def table_author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the vocabulary of each author in ``quote_records`` into a queryable array.

    Returns ``(author, words, n_distinct, n_words)``, where ``words`` holds all of the author's
    ``(word, n)`` entries sorted by word.
    """
    quotes = select_as_quotes(read_table(spark, data_dir, "quote_records", spread=True))
    return profiles.build_nested_profiles(counts.author_word_counts(quotes))


def table_profile_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the vocabulary of each source in ``documents`` into sections by two-letter prefix.

    Sections keep rows small when a full profile is too large for one row. Returns ``(author,
    section, words, n_distinct, n_words)``.
    """
    return profiles.build_profile_sections(
        table_author_word_counts(spark, data_dir), letters=2
    )


def identical_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each input line, valid or not, and the files that contain it.

    The reports do not deduplicate lines, so this shows which duplicates inflate them. Returns
    ``(line_text, n, n_files)``.
    """
    return audit.count_line_occurrences(read_table(spark, data_dir, "quote_lines"))


def token_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each raw token is cleaned and whether it is kept as a word.

    Use this to debug unexpected or missing words in a report. Returns ``(token, n, cleaned,
    n_deleted, kept)``.
    """
    return audit.audit_token_cleaning(read_quotes(spark, data_dir))


def mangled_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported words that result, at least in part, from removing characters inside a token.

    Removing hyphens, apostrophes and accented letters produces words such as ``wellknown`` and
    ``nave``. If both counts are equal, the word never appears intact in the input. Returns
    ``(word, n, n_mangled, usual_token)``.
    """
    return audit.mangled_words(read_quotes(spark, data_dir))


def input_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each input file that the reports drop or may misparse.

    The reports silently skip invalid lines, so use this to detect bad input files. Returns
    ``(file_name, n_lines, n_no_tab, n_short_author, n_kept, n_extra_tabs, n_wordless, n_authors)``.
    """
    return audit.audit_input_files(read_table(spark, data_dir, "quote_lines"))


def saved_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed and duplicate ``saved_count_lines`` of each previous run.

    Check this before resuming from a run. Returns ``(run_id, n_lines, n_damaged, n_repeated,
    n_pairs, n_words)``.
    """
    return audit.saved_run_audit(read_table(spark, data_dir, "saved_count_lines"))


def legacy_label_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which authors are merged or dropped by the shortened labels in legacy profile reports.

    Returns ``(author, n_words, label, n_sharing, outcome)``, where the outcome is ``alone``,
    ``shared`` or ``lost``. A legacy profile is reliable only if its outcome is ``alone``.
    """
    return audit.legacy_label_collisions(read_quotes(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words with their quote and author counts.

    These counts distinguish widely used words from those that a few authors overuse. Returns
    ``(word, word_rank, n, n_quotes, n_authors)``.
    """
    return vocabulary.top_words(read_quotes(spark, data_dir))


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency and compute their cumulative share of the text.

    This shows how many words are needed to cover, say, 95% of the text. Returns ``(word, n,
    word_rank, cumulative_n, coverage)``.
    """
    return vocabulary.cumulative_word_coverage(
        counts.word_counts(read_quotes(spark, data_dir))
    )


def top_authors_per_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five authors for each word: an inverted view of the author profiles.

    Returns ``(word, author, author_rank, n, n_authors, word_total)``. The last two columns cover
    all authors who use the word.
    """
    return vocabulary.top_authors_per_word(_author_word_counts(spark, data_dir))


def word_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each word's share of the current input with its share of ``saved_count_lines``.

    Returns ``(word, n_now, n_saved, share_ratio)``. The ratio is above one for new and rising
    words, and below one for removed and declining words.
    """
    saved = counts.parse_count_lines(read_table(spark, data_dir, "saved_count_lines"))
    return vocabulary.compare_word_shares(
        counts.word_counts(read_quotes(spark, data_dir)), saved
    )


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the growth of the word count and vocabulary size by landing day.

    Most reports scale with the vocabulary, so this helps with capacity planning. Returns
    ``(landed_day, n_words, n_new, words_so_far, vocabulary_size)``.
    """
    return vocabulary.vocabulary_growth(read_quotes(spark, data_dir))


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare words that are one edit away from a much more frequent word.

    These are mostly typos, which lower the count of the intended word. Returns ``(word, n,
    usual_word, n_usual)``.
    """
    return spellings.word_variants(counts.word_counts(read_quotes(spark, data_dir)))


def weekly_rising_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 fastest-growing words for each posting week in ``quote_records``.

    Redelivered quotes are deduplicated. Returns ``(week_start, word, word_rank, n, n_before,
    growth)``.
    """
    quotes = select_as_quotes(read_table(spark, data_dir, "quote_records"))
    return vocabulary.weekly_rising_words(
        deduplicate_records(quotes, "posted_at", "quote_text")
    )


def top_words_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's ten most frequent words as a compact profile.

    Returns ``(author, word, word_rank, n, word_share)``. The share is relative to the author's
    total word count.
    """
    return authors.top_words_per_author(_author_word_counts(spark, data_dir))


def author_signature_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's ten most distinctive words by TF-IDF.

    Rankings by raw frequency look similar for all authors, whereas these differ. Returns
    ``(author, word, word_rank, n, n_authors, score)``.
    """
    return authors.signature_words(_author_word_counts(spark, data_dir))


def author_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the metrics of all reports into one row per author, including those with no words.

    Returns ``(author, n_quotes, quote_rank, n_wordless, n_words, n_distinct, n_once, n_exclusive,
    mean_word_length)``. Authors with the same quote count share a rank.
    """
    return authors.author_summary(read_quotes(spark, data_dir))


def author_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each author's current vocabulary with the one in ``saved_count_lines``.

    This shows what a merge would add. A low overlap suggests two people with the same name.
    Returns ``(author, n_kept, n_new, n_gone, overlap)`` for the authors in either input.
    """
    saved = counts.parse_count_lines(
        read_table(spark, data_dir, "saved_count_lines")
    ).filter("n > 0")
    return authors.compare_profiles(
        word_occurrences(read_quotes(spark, data_dir), "author"), saved
    )


def disputed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes of at least three words that are attributed to more than one author.

    These attributions need editorial review. Returns ``(wording, n_lines, n_authors, main_author,
    n_main)``.
    """
    return authors.disputed_quotes(read_quotes(spark, data_dir))


def author_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quotes per author, grouping the spelling variants of each name.

    The reports match names exactly, so case, spacing and typos split one person's count. Returns
    ``(author, n, main_author, n_spellings, n_group)``.
    """
    return spellings.group_author_spellings(
        counts.quote_counts(read_quotes(spark, data_dir))
    )


def recurring_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigrams and trigrams that occur more than once.

    The author count distinguishes common phrases from author-specific ones. Returns ``(phrase,
    n_words, n, n_authors)``.
    """
    return phrases.recurring_phrases(read_quotes(spark, data_dir))


def word_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find word pairs that co-occur within four positions at least five times.

    Returns ``(word_a, word_b, n, lift)``. A lift well above one indicates that the words are
    associated, rather than just frequent.
    """
    return phrases.word_cooccurrence(read_quotes(spark, data_dir))


def word_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify keywords by their centrality in the graph of adjacent words.

    Returns ``(word, n_neighbours, strength, score)`` after 20 iterations of PageRank.
    """
    return phrases.word_centrality(read_quotes(spark, data_dir))


def frequent_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four words that occur in the same quote, at any distance.

    A set must occur in at least ten quotes and have a support of at least 0.2%. Returns
    ``(word_set, n_words, n_quotes, support)``.
    """
    return word_sets.frequent_word_sets(read_quotes(spark, data_dir))


def word_position_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a positional inverted index of the quotes and read it back.

    The index traces any count to its source lines. Returns ``(word, line_id, author, n,
    positions)``.
    """
    index_dir = scratch_path(spark, "position-index")
    search.write_position_index(read_quotes(spark, data_dir), index_dir)
    return search.read_position_index(spark, index_dir)


def watch_phrase_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every occurrence of the ``watch_phrases``, with three words of context on either side.

    Phrases are tokenized like quotes, so matching ignores case and punctuation. Returns
    ``(phrase_id, line_id, word_position, author, words_before, words_after)``.
    """
    watch_phrases = read_table(spark, data_dir, "watch_phrases")
    return search.find_phrase_matches(read_quotes(spark, data_dir), watch_phrases)


def ranked_quote_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten quotes by BM25 score for each of the ``watch_phrases``.

    Unlike an exact match, a hit may contain only some of the words, in any order. Returns
    ``(phrase_id, line_id, hit_rank, score)``.
    """
    watch_phrases = read_table(spark, data_dir, "watch_phrases")
    return search.search_bm25(read_quotes(spark, data_dir), watch_phrases)


def approx_author_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each author's vocabulary size, with an error of about 1%.

    One sketch per author is shuffled instead of every ``(author, word)`` pair. Returns ``(author,
    n_words, distinct_estimate)``.
    """
    return sketches.author_vocabulary(read_quotes(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.1% of the text, without counting the rare ones.

    Returns ``(word, n_estimate, n_total)``. The error of each estimate is at most 0.01% of the
    total.
    """
    return sketches.frequent_words(read_quotes(spark, data_dir))


def approx_quote_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of quote length, in words, for each feed.

    Feeds that truncate or concatenate lines show up as outliers. Returns ``(feed, pct, n_quotes,
    length_estimate)``.
    """
    return sketches.quote_length_quantiles(read_quotes(spark, data_dir))


def approx_rolling_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct words and authors over the 30-day window ending on each landing day.

    One small summary is stored per day, and all windows are computed from these. Returns
    ``(landed_day, n_quotes, words_estimate, authors_estimate)``.
    """
    summary_dir = scratch_path(spark, "daily-summaries")
    sketches.write_daily_summaries(read_quotes(spark, data_dir), summary_dir)
    return sketches.rolling_vocabulary(spark, summary_dir)
