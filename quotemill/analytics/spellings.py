"""Fuzzy matching of name and word spelling variants, which the reports count separately."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.analytics.authors import top_author
from quotemill.operators.counts import count_by
from quotemill.operators.graph import connected_components
from quotemill.operators.joins import LookupTable
from quotemill.operators.ranking import running_totals
from quotemill.operators.typos import build_one_edit_edges
from quotemill.workspace import materialize


def normalize_name(name: Column | str) -> Column:
    """Lowercase A-Z and remove non-alphanumeric ASCII characters from a name."""
    stripped = F.regexp_replace(name, r"[\p{ASCII}&&\P{Alnum}]", "")
    return F.translate(stripped, ascii_uppercase, ascii_lowercase)


def group_author_spellings(
    quote_counts: DataFrame, min_typo_length: int = 8
) -> DataFrame:
    """Group the authors of ``(author, n)`` rows and add each group's canonical name and totals.

    Two names are linked if their normalized forms are equal and non-empty, or if both forms have at
    least ``min_typo_length`` characters and are one edit apart. Each connected component is a
    group.
    """
    authors = materialize(quote_counts.withColumn("form", normalize_name("author")))
    matchable = authors.filter(F.col("form") != "")
    form_nodes = count_by(matchable, "form", name="n_names").withColumn(
        "node", F.monotonically_increasing_id()
    )
    forms = LookupTable(form_nodes, "form", weight="n_names")
    long_forms = forms.table.filter(F.length("form") >= min_typo_length)
    components = connected_components(build_one_edit_edges(long_forms))
    form_groups = forms.table.join(components, "node", "left").select(
        "form", "n_names", F.coalesce("root", "node").alias("group")
    )
    members = LookupTable(form_groups, "form", weight="n_names").join(matchable)
    groups = members.groupBy("group").agg(
        top_author().alias("main_author"),
        F.count("*").alias("n_spellings"),
        F.sum("n").alias("n_group"),
    )
    grouped = LookupTable(groups, "group", weight="n_spellings").join(members)
    ungrouped = authors.filter(F.col("form") == "").select(
        "author", "n", "author", F.lit(1), "n"
    )
    return grouped.select("author", "n", "main_author", "n_spellings", "n_group").union(
        ungrouped
    )


def word_variants(frequencies: DataFrame, min_ratio: int = 20) -> DataFrame:
    """Return ``(word, n, usual_word, n_usual)`` for likely misspellings of a common word.

    ``usual_word`` is the most frequent word one edit away, and must occur at least ``min_ratio``
    times as often. There is no minimum word length, so short words often match by chance.
    """
    forms = frequencies.toDF("form", "n")
    ranked = LookupTable(
        running_totals(forms, [F.desc("n"), "form"], node=F.lit(1)), "node", "n"
    )
    edges = build_one_edit_edges(ranked.table).filter(F.col("a") != F.col("b"))
    top_neighbours = edges.groupBy("a").agg(F.min("b")).toDF("node", "node_usual")
    pairs = ranked.join(ranked.join(top_neighbours), suffix="_usual")
    return pairs.filter(F.col("n_usual") >= min_ratio * F.col("n")).select(
        F.col("form").alias("word"),
        "n",
        F.col("form_usual").alias("usual_word"),
        "n_usual",
    )
