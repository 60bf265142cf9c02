"""Check that all corpus operators tolerate task retries and malformed UTF-8."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from quotemill.llm.__main__ import main
from quotemill.llm.decontamination import find_leaks
from quotemill.llm.queries import packed_pieces
from quotemill.llm.repeats import remove_repeats
from quotemill.llm.secret_scan import SecretLedger
from quotemill.llm.sharding import assign_balanced_shards, record_size
from quotemill.llm.simhash import simhash_components
from quotemill.llm.token_counts import UnigramVocabulary, count_tokens
from quotemill.llm.toxicity import ToxicityModel
from quotemill.workspace import scratch_path
from tests.llm.support import random_text
from tests.support.results import collect_sorted_rows


def secrets(docs):
    ledger = SecretLedger(docs.sparkSession, scratch_path(docs.sparkSession, "ledger"))
    return ledger.scan(docs).select("row.doc_id", "findings")


OPERATORS = {
    "repeats": remove_repeats,
    "packing": packed_pieces,
    "sharding": lambda docs: assign_balanced_shards(
        docs.select("doc_id", record_size()), 3, ["doc_id"]
    ),
    "secrets": secrets,
    "simhash": simhash_components,
    "toxicity": lambda docs: docs.select("doc_id", ToxicityModel({"ba*": 1.0}).score()),
    "leaks": lambda docs: find_leaks(
        docs, docs.filter("doc_id = 0").toDF("item_id", "text")
    ),
    "tokens": lambda docs: count_tokens(docs, UnigramVocabulary({"ba": -1.0})),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_by_task_retries(spark, name):
    # Synthetic texts, each with a fake secret and two invalid UTF-8 bytes.
    rows = [
        (n, f"{random_text(n % 9, 50)} token=made-up ".encode() + b"\xff\xc3")
        for n in range(12)
    ]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text BINARY")

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made to fail")

    baseline_rows, retried_rows = (
        collect_sorted_rows(
            OPERATORS[name](df.withColumn("text", F.col("text").cast("string")))
        )
        for df in (docs, docs.mapInArrow(fail_first_attempt, docs.schema))
    )
    assert baseline_rows and baseline_rows == retried_rows


def test_cli_writes_query_output(spark, small_dir, tmp_path):
    main(["unigram_token_counts", small_dir, f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").columns == [
        "doc_id",
        "n_bytes",
        "n_tokens",
    ]
