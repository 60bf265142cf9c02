import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.decontamination import drop_contaminated, find_leaks, smith_waterman
from quotemill.llm.queries import benchmark_decontamination
from tests.llm.support import make_documents_df, edge_case_documents, random_text
from tests.support.results import sort_rows, collect_sorted_rows, read_table_rows

ITEM_WORDS = random_text("item", 40).split()
WORD_ID_LISTS = st.lists(st.integers(0, 3), max_size=14)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id BIGINT, text STRING")


def reference_score(a, b):
    row, best = [0] * (len(b) + 1), 0
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if x == y else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best = max(best, *row)
    return best


def text_containing(seed, words):
    return " ".join([random_text(seed, 300), *words, random_text(f"after {seed}", 50)])


@settings(deadline=None, max_examples=300)
@given(WORD_ID_LISTS, WORD_ID_LISTS)
def test_smith_waterman_matches_reference_implementation(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )


@pytest.mark.usefixtures("as_if_large")
def test_detects_edited_copies_and_ignores_short_overlaps(spark):
    paraphrased = ["other" if i % 5 == 2 else word for i, word in enumerate(ITEM_WORDS)]
    docs = edge_case_documents() + [
        (20, text_containing(20, [f"{word.upper()},\n" for word in ITEM_WORDS])),
        (21, text_containing(21, paraphrased)),
        (
            22,
            text_containing(
                22,
                ITEM_WORDS[:10] + ["two", "more"] + ITEM_WORDS[10:25] + ITEM_WORDS[28:],
            ),
        ),
        (23, text_containing(23, ITEM_WORDS[5:18])),
        (24, text_containing(24, ITEM_WORDS[5:17])),
        (25, text_containing(25, ITEM_WORDS[::-1])),
        (None, " ".join(ITEM_WORDS * 2)),
        (None, " ".join(ITEM_WORDS * 2)),
    ]
    items = [(7, " ".join(ITEM_WORDS))] * 2 + [
        (8, None),
        (9, ""),
        (10, "one"),
        (None, random_text(24, 4)),
    ]
    assert collect_sorted_rows(
        find_leaks(make_documents_df(spark, docs), make_benchmark_df(spark, items))
    ) == sort_rows(
        [
            (20, 7, 1.0, 300, 340),
            (21, 7, (2 * 32 - 8) / 80, 300, 340),
            (22, 7, (2 * 37 - 5) / 80, 300, 339),
            (23, 7, 26 / 80, 300, 313),
            (24, None, 1.0, 0, 4),
            (None, 7, 1.0, 0, 40),
        ]
    )


def test_drops_widespread_leak_and_preserves_clean_rows(spark):
    clean_docs = edge_case_documents() + [
        (200 + n, text_containing(n, ITEM_WORDS[:3])) for n in range(40)
    ]
    contaminated_docs = [
        (100 + n, text_containing(n, ITEM_WORDS)) for n in range(40)
    ] + [(5, " ".join(ITEM_WORDS))]
    benchmark_df = make_benchmark_df(spark, [(1, " ".join(ITEM_WORDS))])
    result_df = drop_contaminated(
        make_documents_df(spark, clean_docs + contaminated_docs), benchmark_df
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        make_documents_df(spark, clean_docs)
    )


@pytest.mark.parametrize("n_whole_copies", [0, 1])
def test_detects_long_item_excerpt_in_thousands_of_documents(spark, n_whole_copies):
    item = random_text("long item", 80).split()
    excerpt = " ".join(item[20:33])
    docs = [(n, f"page {n} {excerpt} stop") for n in range(2000)]
    docs += [(2000, " ".join(item))] * n_whole_copies
    leaks_df = find_leaks(
        make_documents_df(spark, docs), make_benchmark_df(spark, [(1, " ".join(item))])
    )
    expected = [(n, 1, 13 / 80, 2, 15) for n in range(2000)]
    assert collect_sorted_rows(leaks_df) == sort_rows(
        expected + [(2000, 1, 1.0, 0, 80)] * n_whole_copies
    )


def test_duplicate_texts_do_not_inflate_seed_frequency(spark):
    # Synthetic paraphrase that preserves only the item's first trigram.
    paraphrased = [
        "other" if i and i % 3 == 0 else word for i, word in enumerate(ITEM_WORDS)
    ]
    docs = [(n, " ".join(paraphrased)) for n in range(30)] + [
        (30, " ".join(ITEM_WORDS))
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, docs),
        make_benchmark_df(spark, [(1, " ".join(ITEM_WORDS))]),
    )
    assert leaks_df.count() == 31


def test_prompt_template_alone_does_not_match_other_items(spark):
    template = random_text("template", 14).split()
    questions = [
        template + random_text(f"question {n}", 20).split() for n in range(120)
    ]
    items = [(n, " ".join(words)) for n, words in enumerate([*questions, template])]
    docs = [(n, text_containing(n, [*template, "stop"])) for n in range(30)]
    docs.append((30, text_containing(30, questions[7])))
    leaks_df = find_leaks(
        make_documents_df(spark, docs), make_benchmark_df(spark, items)
    )
    expected = [*((n, 120, 1.0) for n in range(31)), (30, 7, 1.0)]
    assert collect_sorted_rows(
        leaks_df.select("doc_id", "item_id", "similarity")
    ) == sort_rows(expected)


def test_shared_passage_matches_every_item_containing_it(spark):
    passage = random_text("passage", 200).split()
    items = [
        (n, " ".join([*passage, random_text(f"question {n}", 10)])) for n in range(101)
    ]
    docs = [(n, text_containing(n, passage)) for n in range(11)] + [
        (11, text_containing(11, passage[:12]))
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, docs), make_benchmark_df(spark, items)
    )
    expected = [
        (n, item_id, 200 / 210, 300, 500) for n in range(11) for item_id in range(101)
    ]
    assert collect_sorted_rows(leaks_df) == sort_rows(expected)


def test_duplicate_items_are_not_treated_as_template(spark):
    items = [(n, " ".join(ITEM_WORDS)) for n in range(120)]
    docs = [(n, " ".join(ITEM_WORDS[:30])) for n in range(12)]
    assert (
        find_leaks(
            make_documents_df(spark, docs), make_benchmark_df(spark, items)
        ).count()
        == 12 * 120
    )


def test_empty_tables(spark):
    rows = [(1, random_text(1, 20))]
    assert (
        collect_sorted_rows(
            find_leaks(make_documents_df(spark, []), make_benchmark_df(spark, rows))
        )
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_query_finds_exactly_the_injected_items_in_sample_data(spark, data_dir):
    def load_normalized_texts(table_name, id_col):
        rows = read_table_rows(data_dir, table_name)
        return {
            row[id_col]: " ".join(re.findall(r"\w+", row["text"].lower()))
            for row in rows
        }

    docs = load_normalized_texts("documents", "doc_id")
    items = load_normalized_texts("benchmark", "item_id")
    exact_matches = {
        (d, i) for d, text in docs.items() for i, item in items.items() if item in text
    }
    leaks = benchmark_decontamination(spark, data_dir).collect()
    assert exact_matches and exact_matches == {
        leak[:2] for leak in leaks if leak.similarity == 1
    }
    for leak in leaks:
        item = items[leak.item_id].split()
        assert leak.similarity == reference_score(item, docs[leak.doc_id].split()) / (
            2 * len(item)
        )
