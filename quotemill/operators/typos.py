"""Find strings at edit distance one, exactly and without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.joins import get_shuffle_partitions

# Matches any single character. Must not occur in the input strings.
_WILDCARD = "*"

# A pattern keeps this many characters around its wildcard and hashes the rest. A stray tab can
# turn a whole quote into an author name, and full patterns would be quadratic in its length.
_WINDOW = 48


def build_one_edit_edges(forms: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` that connect all ``(node, form)`` rows that are one edit apart.

    Two forms are one edit apart if and only if they share a pattern: a form with one character
    replaced by the wildcard, or with the wildcard inserted. All forms that share a pattern are
    connected, so linking each to the smallest node is enough. A pattern matches at most one form
    per character of the alphabet.
    """
    form = F.col("form")
    start = F.col("start")
    inserted = F.col("inserted")
    end = start + _WINDOW - inserted
    outside = F.concat(F.left(form, start), F.lit(_WILDCARD), F.substr(form, end + 1))
    windows = (
        forms.repartition(get_shuffle_partitions(forms), "node")
        .withColumn("inserted", F.explode(F.lit([0, 1])))
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.lit(0), F.length(form) - 1 + inserted, F.lit(_WINDOW))
            ),
        )
        .select(
            "node",
            "inserted",
            F.substr(form, start + 1, end - start).alias("window"),
            F.when(F.length(outside) > 1, F.unhex(F.sha2(outside, 256))).alias(
                "outside"
            ),
        )
    )
    window, pos = F.col("window"), F.col("at")
    pattern = F.concat(
        F.left(window, pos), F.lit(_WILDCARD), F.substr(window, pos + 2 - inserted)
    )
    patterns = windows.withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.length(window) - 1 + inserted))
    ).select("node", "outside", pattern.alias("pattern"))
    min_node = F.min("node").over(Window.partitionBy("outside", "pattern"))
    return patterns.select(F.col("node").alias("a"), min_node.alias("b"))
