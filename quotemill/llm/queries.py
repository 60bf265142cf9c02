"""Queries that run the corpus operators on a dataset, as functions of ``(spark, data_dir)``.

Each query applies one operator to a whole table, and returns digests in place of large outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.chat import format_conversations
from quotemill.llm.decontamination import find_leaks
from quotemill.llm.documents import read_corpus_table, store, text_or_empty
from quotemill.llm.embedding_dedup import embedding_components
from quotemill.llm.packing import pack_by_retrieval
from quotemill.llm.repeats import remove_repeats
from quotemill.llm.secret_scan import BASE_RULES, REPORT_RULES, SecretLedger
from quotemill.llm.sharding import assign_balanced_shards, record_size
from quotemill.llm.simhash import simhash_components
from quotemill.llm.token_counts import UnigramVocabulary, count_tokens
from quotemill.llm.toxicity import ToxicityModel, fit_toxicity_model
from quotemill.workspace import scratch_path

N_SHARDS = 24


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes.

    Returns ``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)``.
    """
    return remove_repeats(_read_documents(spark, data_dir), min_bytes=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors that share a label and have a cosine similarity of at least 0.98.

    Returns ``(vec_id, n_links, component_id, kept)``.
    """
    components = embedding_components(
        read_corpus_table(spark, data_dir, "embeddings"), 0.98
    )
    return components.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def chat_snapshot_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse chat snapshots into maximal conversations, formatted as ChatML.

    Returns ``(conv_id, part, n_turns, n_copies, text, learned_spans)``, with the spans as
    comma-separated ``start:end`` pairs.
    """
    chats = format_conversations(read_corpus_table(spark, data_dir, "conversations"))
    return chats.withColumn(
        "learned_spans", _format_structs(F.col("learned_spans"), "start", "end")
    )


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`packed_pieces` on all documents."""
    return packed_pieces(_read_documents(spark, data_dir))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token windows.

    Returns ``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset)``.
    """
    pieces = pack_by_retrieval(
        docs, tokenizer_file("byte_bpe_50k.json"), window=2048, end_id=1
    )
    doc_columns = (
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    )
    return store(pieces.select(*doc_columns, "sequence_id", "offset"))


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 size-balanced shards in id order.

    Returns ``(doc_id, size, text_crc32, law, shard, slot, grown_shard)``. The sharding strategy
    (``law``) is ``bytes``, so ``grown_shard``, which only applies to key-based sharding, is null.
    """
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", record_size(), F.crc32(text_or_empty()).alias("text_crc32")
    )
    # Computing range boundaries rescans the records; materialize them to avoid rereading the text.
    return assign_balanced_shards(
        store(records), N_SHARDS, order=["doc_id", "text_crc32"]
    ).select(
        "row.*",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def secret_ledger_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for secrets, starting from an empty ledger.

    Returns ``(doc_id, n_assign, n_access, n_hex, base_sha256, spans)``. ``spans`` lists all
    findings as ``kind:start:end``; the digest covers only the base rules' findings. A base finding
    spans the full match, so an assignment starts at the name being assigned.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = SecretLedger(spark, scratch_path(spark, "ledger"), REPORT_RULES).scan(
        docs
    )

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "row.doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(
            _format_structs(filter_findings(*base_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_structs(F.col("findings"), "kind", "start", "end").alias("spans"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by the SimHash of four-word shingles, linking within Hamming distance 4.

    Returns ``(doc_id, fingerprint, component_id)``.
    """
    components = simhash_components(_read_documents(spark, data_dir))
    return components.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def lexicon_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with the model from :func:`train_toxicity_model`.

    Returns ``(doc_id, held_out, score, predicted)``.
    """
    score = train_toxicity_model(spark, data_dir).score()
    scored = _read_documents(spark, data_dir).select(
        "doc_id", _is_held_out(), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a lexicon model on the ``labels`` table, holding out 20% of the ids for evaluation."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items that leaked into the documents.

    Returns ``(doc_id, item_id, similarity, start_word, end_word)`` for each leak.
    """
    return find_leaks(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` under the pieces and scores of ``piece_bpe_32k.model``."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_file("piece_bpe_32k.model")
    )
    return count_tokens(_read_documents(spark, data_dir), vocabulary)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents", spread=True)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0).alias("held_out")


def _format_structs(structs: Column, *fields: str) -> Column:
    entries = F.transform(
        structs, lambda entry: F.concat_ws(":", *(entry[f] for f in fields))
    )
    return F.array_join(entries, ",")


QUERIES = {
    query.__name__: query
    for query in (
        suffix_array_dedup,
        embedding_near_dedup,
        chat_snapshot_collapse,
        retrieval_packing,
        byte_balanced_shards,
        secret_ledger_scan,
        simhash_near_dedup,
        lexicon_toxicity,
        benchmark_decontamination,
        unigram_token_counts,
    )
}
