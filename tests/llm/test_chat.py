"""All chat turns in this file are synthetic."""

import random
import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from quotemill.llm.chat import ChatTemplate, format_conversations
from quotemill.llm.queries import chat_snapshot_collapse
from quotemill.session import overridden
from tests.llm.support import run_reference_sql
from tests.support.results import sort_rows, collect_sorted_rows

SHORT_TEMPLATE = ChatTemplate("<", ">", ";", learned_role="b")


def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )
    return df.selectExpr("*", "1 AS part", "2 AS place", "3 AS digest", "4 AS n_turns")


def make_chat_rows(conv_id, messages, first=0, step=1):
    return [
        (conv_id, first + i * step, "ab"[i % 2], text)
        for i, text in enumerate(messages)
    ]


def test_only_maximal_conversations_are_rendered(spark):
    rows = [
        *make_chat_rows(1, ["hi"]),
        *make_chat_rows(2, ["hi", "yo"], first=5, step=3),
        *make_chat_rows(4, ["hi", "yo", "bye"]),
        *make_chat_rows(3, ["hi", "yo", "bye"]) * 2,
        *make_chat_rows(5, ["hi", "😀"]),
        *make_chat_rows(6, ["bye", "yo", "hi"]),
        (7, 0, "b", "hi"),
        (8, None, None, None),
        (8, 0, "b", ""),
        (8, 0, "a", "tie"),
        (None, 0, "a", "x" * 300_000),
    ]
    actual = format_conversations(make_turns_df(spark, rows), SHORT_TEMPLATE).collect()
    assert sort_rows(
        (*row[:-1], list(map(tuple, row.learned_spans))) for row in actual
    ) == [
        (3, 0, 3, 2, "<a>hi;<b>yo;<a>bye;", [(9, 12)]),
        (5, 0, 2, 1, "<a>hi;<b>😀;", [(9, 11)]),
        (6, 0, 3, 1, "<a>bye;<b>yo;<a>hi;", [(10, 13)]),
        (7, 0, 1, 1, "<b>hi;", [(3, 6)]),
        (8, 0, 3, 1, "<unknown>;<a>tie;<b>;", [(20, 21)]),
        (None, 0, 1, 1, f"<a>{'x' * 300_000};", []),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_long_conversation_is_hashed_and_rendered_in_parts(spark):
    messages = [str(n % 7) for n in range(50)]
    rows = (
        make_chat_rows(1, messages[:33], step=2)
        + make_chat_rows(2, messages)
        + make_chat_rows(3, messages[1:4])
    )
    actual = collect_sorted_rows(
        format_conversations(
            make_turns_df(spark, rows), SHORT_TEMPLATE, turns_per_part=10
        )
    )
    assert [row[:3] for row in actual] == [
        *((2, part, 10) for part in range(5)),
        (3, 0, 3),
    ]
    full_text = "".join(
        f"<{role}>{text};" for _, _, role, text in make_chat_rows(2, messages)
    )
    assert "".join(row[4] for row in actual[:5]) == full_text


@pytest.mark.parametrize("crowded_id", [1, None])
def test_turns_with_tied_turn_numbers_are_split_into_parts(spark, crowded_id):
    messages = sorted(
        map(str, range(95)), key=lambda text: sha256(text.encode()).digest()
    )
    tied_rows = [(crowded_id, 0, "a", text) for text in messages] * 2
    prefix_rows = [(2, i, "a", text) for i, text in enumerate(messages[:25])]
    duplicate_rows = make_chat_rows(3, ["again"]) * 30
    turns_df = make_turns_df(
        spark, tied_rows + prefix_rows + duplicate_rows
    ).repartition(3)
    rendered = [f"<a>{text};" for text in messages]
    chunks = [rendered[i : i + 10] for i in range(0, 95, 10)]
    expected = [
        (crowded_id, part, len(chunk), 1, "".join(chunk))
        for part, chunk in enumerate(chunks)
    ]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_sorted_rows(
            format_conversations(turns_df, SHORT_TEMPLATE, turns_per_part=10).drop(
                "learned_spans"
            )
        )
    assert actual == sort_rows([*expected, (3, 0, 1, 1, "<a>again;")])


def test_sparse_turn_numbers_stay_in_one_row(spark):
    turns_df = make_turns_df(
        spark, make_chat_rows(1, ["hi", "yo", "bye"], first=-(10**12), step=10**12)
    )
    assert [
        row[:5]
        for row in collect_sorted_rows(format_conversations(turns_df, SHORT_TEMPLATE))
    ] == [(1, 0, 3, 1, "<a>hi;<b>yo;<a>bye;")]


def test_text_column_is_shuffled_once(spark, data_dir, capsys):
    chat_snapshot_collapse(spark, data_dir).explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert len(exchanges) == 2
    assert sum("text#" in exchange for exchange in exchanges) == 1


def test_empty_table(spark):
    assert collect_sorted_rows(format_conversations(make_turns_df(spark, []))) == []


def test_query_matches_reference_sql(spark, data_dir, tmp_path):
    rng = random.Random(1)
    texts = ["yes", "no", "", None]
    rows = [
        row
        for n in range(200)
        for row in make_chat_rows(n, rng.choices(texts, k=1 + n % 5))
    ]
    pq.write_table(
        make_turns_df(spark, rows).toArrow(), tmp_path / "conversations.parquet"
    )
    for input_dir in (data_dir, str(tmp_path)):
        expected = run_reference_sql(
            "chat_snapshot_collapse", "conversations", input_dir
        )
        assert (
            expected
            and collect_sorted_rows(chat_snapshot_collapse(spark, input_dir))
            == expected
        )
