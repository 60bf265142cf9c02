"""Convert chat logs to training text using only built-in Spark functions.

Chat services often log the full conversation after every turn. Training on every snapshot would
duplicate the early turns many times, so only maximal conversations, those that are not a prefix
of another, are rendered.

Input rows are ``(conv_id, turn, role, text)``; other columns are ignored and duplicate rows are
dropped. Turns are sorted by turn number, nulls first, with ties broken by role and then by the
SHA-256 of the text. Only the relative order matters, not the turn numbers. Null text is treated as
empty, a null role becomes ``unknown``, and rows with a null ``conv_id`` form one conversation.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.llm.documents import CorpusLookup, store, text_or_empty

# Conversations are split into parts of this many turns to spread very long ones across tasks.
TURNS_PER_PART = 4096

_HASH_LANES = ("low", "high")
_DIGEST_BYTES = 16


class ChatTemplate(NamedTuple):
    """Turn delimiters (ChatML by default) and the role whose turns are training targets."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    learned_role: str = "assistant"


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return ``(conv_id, part, n_turns, n_copies, text, learned_spans)`` for maximal conversations.

    A conversation is dropped if it is a prefix of a longer one. Identical conversations are
    deduplicated to the smallest id and counted in ``n_copies``. ``learned_spans`` are
    ``(start, end)`` code point offsets into ``text``; each covers a ``learned_role`` message and its
    closing delimiter. A conversation of up to ``turns_per_part`` turns produces one row with
    ``part`` 0; longer ones produce one row per part. Empty input produces no rows.
    """
    role = F.coalesce("role", F.lit("unknown")).alias("role")
    # Wrap the id in a struct to make the join key null-safe.
    normalized_df = turns_df.select(
        F.struct("conv_id").alias("chat"), "turn", role, text_or_empty()
    )
    assigned_df = _assign_parts(normalized_df, turns_per_part)
    maximal_df = store(
        _find_maximal_parts(store(_hash_turns(assigned_df, turns_per_part)))
    )

    def add_sort_key(turn: Column) -> Column:
        return F.struct(
            turn["turn"], turn["role"], _digest(turn["text"]), turn.alias("whole")
        )

    distinct_turns = F.collect_set(F.struct("turn", "role", "text"))
    sorted_turns = F.sort_array(F.transform(distinct_turns, add_sort_key))["whole"]
    # Parts are bounded in size, so the aggregation can reuse the join's shuffle.
    grouped = assigned_df.join(
        maximal_df.hint("shuffle_hash"), ["chat", "part"]
    ).groupBy(*maximal_df.columns)
    return grouped.agg(sorted_turns.alias("turns")).select(
        "chat.conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        "n_copies",
        _render_turns("turns", template).alias("text"),
        _learned_spans("turns", template).alias("learned_spans"),
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.substring(F.sha2(text, 256), 1, 2 * _DIGEST_BYTES))


def _assign_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a ``part`` column, sorting only conversations with more than ``turns_per_part`` rows."""
    sizes_df = turns_df.groupBy("chat").agg(F.count("*").alias("n_rows"))
    oversized_chats = CorpusLookup(
        sizes_df.filter(F.col("n_rows") > turns_per_part), "chat", weight="n_rows"
    )
    single_part_df = turns_df.withColumn("part", F.lit(0).cast("long"))
    if not oversized_chats.n_rows:
        return single_part_df
    numbered_df = _add_turn_positions(oversized_chats.join(turns_df, "semi").distinct())
    split_df = numbered_df.select(
        *turns_df.columns, F.expr(f"position DIV {turns_per_part}").alias("part")
    )
    return oversized_chats.join(single_part_df, "anti").unionByName(store(split_df))


def _add_turn_positions(turns_df: DataFrame) -> DataFrame:
    """Add each turn's zero-based ``position`` within its conversation.

    Range partitioning on the full sort key also spreads out turns that share a turn number.
    """
    sort_cols = ["turn", "role", "digest"]
    partitioned_df = turns_df.withColumn(
        "digest", _digest(F.col("text"))
    ).repartitionByRange("chat", *sort_cols)
    # Range bounds are resampled on every evaluation, so materialize to keep partitions stable.
    blocks_df = store(partitioned_df.withColumn("block", F.spark_partition_id()))
    sizes_df = blocks_df.groupBy("chat", "block").agg(F.count("*").alias("n_turns"))
    block_offset = _aggregate_preceding(
        F.sum("n_turns"), Window.partitionBy("chat").orderBy("block")
    )
    index_in_block = (
        F.row_number().over(Window.partitionBy("chat", "block").orderBy(*sort_cols)) - 1
    )
    with_offsets_df = blocks_df.join(
        sizes_df.select("chat", "block", block_offset.alias("first")), ["chat", "block"]
    )
    return with_offsets_df.withColumn("position", F.col("first") + index_in_block)


def _hash_turns(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return ``(chat, part, hashes)`` with each turn's position and 128-bit hash.

    The hash covers the turn's position, role and text.
    """

    def hash_turn(turn: Column, index: Column) -> Column:
        position = F.col("part") * turns_per_part + index
        hash_inputs = position, turn["role"], turn["digest"]
        lanes = (
            F.xxhash64(F.lit(lane), *hash_inputs).alias(lane) for lane in _HASH_LANES
        )
        return F.struct(position.alias("position"), *lanes)

    distinct_turns = F.collect_set(
        F.struct("turn", "role", _digest(F.col("text")).alias("digest"))
    )
    parts_df = turns_df.groupBy("chat", "part").agg(
        F.sort_array(distinct_turns).alias("turns")
    )
    return parts_df.select(
        "chat", "part", F.transform("turns", hash_turn).alias("hashes")
    )


def _find_maximal_parts(parts_df: DataFrame) -> DataFrame:
    """Return ``(chat, part, n_copies)`` for each part of the deduplicated maximal conversations.

    A sequence of turns is hashed by XORing its turn hashes, which gives a rolling prefix hash.
    Both sides of the anti-join are deduplicated first to avoid skew from common prefixes.
    """

    def xor_hashes(lane: str) -> Column:
        zero = F.lit(0).cast("long")
        return F.aggregate(
            f"hashes.{lane}", zero, lambda acc, x: acc.bitwiseXOR(x)
        ).alias(lane)

    join_keys = ["n_turns", *_HASH_LANES]
    part_totals_df = parts_df.select(
        "chat", "part", F.size("hashes").alias("n_turns"), *map(xor_hashes, _HASH_LANES)
    )
    conversations_df = part_totals_df.groupBy("chat").agg(
        F.max("part").alias("last_part"),
        F.sum("n_turns").alias("n_turns"),
        *(F.bit_xor(lane).alias(lane) for lane in _HASH_LANES),
    )
    deduped_df = conversations_df.groupBy(*join_keys).agg(
        F.struct(F.min("chat.conv_id").alias("conv_id")).alias("chat"),
        F.max("last_part").alias("last_part"),
        F.count("*").alias("n_copies"),
    )
    maximal_df = deduped_df.join(
        _compute_prefix_hashes(parts_df, part_totals_df).distinct(), join_keys, "anti"
    )
    part_index = F.explode(F.sequence(F.lit(0).cast("long"), "last_part"))
    return maximal_df.select("chat", part_index.alias("part"), "n_copies")


def _compute_prefix_hashes(parts_df: DataFrame, part_totals_df: DataFrame) -> DataFrame:
    """Return the length (``n_turns``) and hash of the conversation prefix before each turn.

    The hash combines the totals of the preceding parts with the preceding turns in the same part.
    """
    part_window = Window.partitionBy("chat").orderBy("part")
    preceding_hash = F.struct(
        *(
            _aggregate_preceding(F.bit_xor(lane), part_window).alias(lane)
            for lane in _HASH_LANES
        )
    )
    part_prefixes_df = part_totals_df.select(
        "chat", "part", preceding_hash.alias("carried")
    )
    turns_df = parts_df.join(part_prefixes_df, ["chat", "part"]).select(
        *part_prefixes_df.columns, F.inline("hashes")
    )

    def hash_prefix(lane: str) -> Column:
        turn_window = Window.partitionBy("chat", "part").orderBy("position")
        return (
            F.col("carried")[lane]
            .bitwiseXOR(_aggregate_preceding(F.bit_xor(lane), turn_window))
            .alias(lane)
        )

    return turns_df.select(
        F.col("position").alias("n_turns"), *map(hash_prefix, _HASH_LANES)
    )


def _aggregate_preceding(aggregate: Column, window: WindowSpec) -> Column:
    """Aggregate over the preceding rows of a window, returning 0 for the first row."""
    return F.coalesce(
        aggregate.over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def _turn_header(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(
        F.lit(template.before_role), turn["role"], F.lit(template.after_role)
    )


def _turn_body(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(turn["text"], F.lit(template.after_text))


def _render_turns(turns_col: str, template: ChatTemplate) -> Column:
    def render(turn: Column) -> Column:
        return F.concat(_turn_header(turn, template), _turn_body(turn, template))

    return F.array_join(F.transform(turns_col, render), "")


def _learned_spans(turns_col: str, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(_turn_header(turn, template))
        end = start + F.length(_turn_body(turn, template))
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.learned_role, appended).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    empty_spans = F.array().cast("ARRAY<STRUCT<start: INT, end: INT>>")
    initial = F.struct(F.lit(0).alias("end"), empty_spans.alias("spans"))
    return F.aggregate(turns_col, initial, accumulate_spans)["spans"]
