import zlib

import pytest
from pyspark.sql import functions as F

from quotemill.llm.lexicon import LexiconMatcher, normalize_words
from quotemill.llm.queries import lexicon_toxicity, train_toxicity_model
from quotemill.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity_model
from tests.llm.support import make_documents_df, edge_case_documents, random_text
from tests.support.results import collect_sorted_rows, read_table_rows

# The insults and their obfuscated variants in this file are synthetic test data.
OBFUSCATED_WORDS = [
    "DIMWITS!",
    "d1mw1t5",
    "dimwit\N{CYRILLIC SMALL LETTER DZE}",
    "\N{FULLWIDTH LATIN SMALL LETTER D}imwits",
    "dim\N{ZERO WIDTH SPACE}wits",
    "@dimwits",
    "dimwits$$$",
]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, toxic INT")


@pytest.mark.parametrize("text", [*OBFUSCATED_WORDS, "r@$cal", "$coundrel"])
def test_matches_obfuscated_words(text):
    assert (
        len(
            LexiconMatcher(["dimwits", "rascal", "scoundrel"]).hits(
                normalize_words(f"you {text}")
            )
        )
        == 1
    )


def test_word_boundaries_stems_phrases_and_exceptions():
    matcher = LexiconMatcher(
        ["rat", "get lost", "dolt*", "dolts"], ["rat race", "lab rat", "doltish*"]
    )

    def find_hits(text):
        return sorted(matcher.hits(normalize_words(text)))

    assert (
        find_hits("pirate ratio")
        == find_hits("a lab rat in the rat-race")
        == find_hits("doltishly")
        == []
    )
    assert find_hits("rat rat race, rat") == [0, 0]
    assert find_hits("Get\n lost, dolts") == [1, 2]


def test_score_decreases_with_length_and_edge_case_rows_are_kept(spark):
    model = ToxicityModel({"dimwit": 1.0, "dull": 0.01})
    clean = edge_case_documents() + [
        (20, f"dimwit {random_text(1, 5000)}"),
        (21, f"dull {random_text(1, 50)}"),
    ]
    toxic = [
        (22, f"dimwit {random_text(1, 50)}"),
        (None, random_text(2, 20_000) + " dimwit" * 200),
    ]
    assert collect_sorted_rows(
        drop_toxic(make_documents_df(spark, clean + toxic), model)
    ) == collect_sorted_rows(make_documents_df(spark, clean))
    assert collect_sorted_rows(drop_toxic(make_documents_df(spark, []), model)) == []


def test_training_learns_stems_and_is_robust_to_near_duplicates(spark):
    clean = [(100 + n, random_text(n, 60)) for n in range(60)]
    toxic = [
        (200 + n, f"{random_text(n + 99, 60)} quix{'bcdfg'[n % 5]}{n} quixy{n}")
        for n in range(20)
    ]
    near_duplicates = [
        (300 + n, f"{random_text('copied', 60)} quixy {n}") for n in range(30)
    ]
    labels = [
        (doc_id, int(doc_id >= 200)) for doc_id, _ in clean + toxic + near_duplicates
    ]
    labels += [(None, 1), (6, None), (1, 0), (4, 0), (4, 0)]
    docs = make_documents_df(
        spark, edge_case_documents() + clean + toxic + near_duplicates
    )
    assert list(fit_toxicity_model(docs, make_labels_df(spark, labels)).weights) == [
        "quix*"
    ]


def test_model_trained_without_labels_keeps_all_documents(spark):
    docs = make_documents_df(spark, edge_case_documents())
    assert (
        drop_toxic(docs, fit_toxicity_model(docs, make_labels_df(spark, []))).count()
        == docs.count()
    )


def test_held_out_precision_and_recall(spark, large_dir):
    predictions = {
        row.doc_id: row for row in lexicon_toxicity(spark, large_dir).collect()
    }
    assert len(predictions) == len(read_table_rows(large_dir, "documents"))
    for row in predictions.values():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out_labels = [
        row
        for row in read_table_rows(large_dir, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    toxic_ids = {row["doc_id"] for row in held_out_labels if row["toxic"]}
    flagged_ids = {
        row["doc_id"] for row in held_out_labels if predictions[row["doc_id"]].predicted
    }
    assert len(toxic_ids & flagged_ids) >= 0.9 * max(len(toxic_ids), len(flagged_ids))


def test_held_out_labels_do_not_affect_training(spark, small_dir, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    assert train_toxicity_model(spark, str(tmp_path)) == train_toxicity_model(
        spark, small_dir
    )
