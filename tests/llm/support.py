"""Synthetic documents and reference implementations for the corpus tests."""

import random
from importlib.resources import files

import duckdb
import numpy as np

from tests.support.results import sort_rows

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"

# Column names that the operators use internally.
CLASHING_NAMES = (
    "key",
    "row",
    "node",
    "blob",
    "findings",
    "size",
    "score",
    "n_rows",
    "_salt",
)


def random_text(seed, n_words):
    """Generate synthetic words, varied enough that different seeds share no word sequences."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgkmnprvz" for vowel in "aeou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def edge_case_documents():
    """Return nulls, blanks, a very long text, non-Latin text, and duplicate texts, ids and rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (None, random_text("no id", 60)),
        (None, random_text("no id either", 60)),
        (None, None),
        (4, random_text("repeated", 80)),
        (4, random_text("repeated", 80)),
        (5, random_text("one text of an id", 70)),
        (5, random_text("another text of that id", 70)),
        (6, random_text("long", 30_000)),
        (7, "Ünïcode текст 漢字かな 😀　  x\x00y " * 9),
        (-8, random_text("copied", 90)),
        (2**62, random_text("copied", 90)),
        (9, "z" * 3000),
        (10, "one"),
    ]


def make_documents_df(spark, docs):
    """Build a ``(doc_id, text)`` DataFrame with extra columns to expose name collisions."""
    df = spark.createDataFrame(docs, DOCUMENT_SCHEMA)
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CLASHING_NAMES))


def run_reference_sql(query_name, table_name, data_dir):
    """Run a query's reference SQL in DuckDB on one Parquet table and return the sorted rows."""
    sql = files("quotemill.llm").joinpath("sql", f"{query_name}.sql").read_text()
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
        return sort_rows(conn.sql(sql).fetchall())


def min_reachable_ids(ids, adjacency):
    """Return the minimum non-null id in each row's connected component of an adjacency matrix."""
    labels = np.arange(len(ids))
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (new_labels == labels).all():
            break
        labels = new_labels
    components = [
        [i for i, other in zip(ids, labels) if other == label] for label in labels
    ]
    return [
        min((i for i in members if i is not None), default=None)
        for members in components
    ]
