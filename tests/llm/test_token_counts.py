import random
from itertools import product

import pytest
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from quotemill.llm.queries import tokenizer_file, unigram_token_counts
from quotemill.llm.token_counts import SPACE_MARKER, UnigramVocabulary, count_tokens
from tests.llm.support import make_documents_df, edge_case_documents
from tests.support.results import sort_rows, collect_sorted_rows, read_table_rows


def reference_token_counts(vocabulary, rows, *, by_word):
    """Return ``(doc_id, n_bytes, n_tokens)`` rows using the ``tokenizers`` unigram model."""
    pieces = [("", 0.0), *vocabulary.scores.items()]
    if vocabulary.byte_fallback:
        pieces += [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    space_normalizers = [
        normalizers.Prepend(SPACE_MARKER),
        normalizers.Replace(" ", SPACE_MARKER),
    ]
    tokenizer.normalizer = normalizers.Sequence(space_normalizers)
    if by_word:
        word_pattern = Regex(f"{SPACE_MARKER}+[^{SPACE_MARKER}]*")
        tokenizer.pre_tokenizer = pre_tokenizers.Split(word_pattern, "isolated")
    texts = [(doc_id, text or "") for doc_id, text in rows]
    return sort_rows(
        (i, len(text.encode()), len(tokenizer.encode(text))) for i, text in texts
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("step", [1.0, 0.1])
def test_ties_rounding_and_unknown_characters_match_tokenizers_library(
    spark, step, byte_fallback
):
    rng = random.Random(3)
    candidates = (
        "".join(chars)
        for n in (2, 3, 4)
        for chars in product(f"abé{SPACE_MARKER}", repeat=n)
    )
    pieces = [
        "a",
        "b",
        SPACE_MARKER,
        *(piece for piece in candidates if rng.random() < 0.3),
    ]
    scores = {piece: -step * (len(piece) + rng.randint(0, 1)) for piece in pieces}
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    alphabet = f"aaabbb é😀{SPACE_MARKER}"
    rows = [(n, "".join(rng.choices(alphabet, k=n % 25))) for n in range(2000)]
    result_df = count_tokens(make_documents_df(spark, rows), vocabulary)
    assert collect_sorted_rows(result_df) == reference_token_counts(
        vocabulary, rows, by_word=True
    )


def test_query_matches_full_text_encoding(spark, small_dir, tmp_path):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(small_dir, "documents")
    ]
    rows += edge_case_documents()
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_file("piece_bpe_32k.model")
    )
    expected = reference_token_counts(vocabulary, rows, by_word=False)
    assert collect_sorted_rows(unigram_token_counts(spark, str(tmp_path))) == expected


def test_empty_table(spark):
    assert (
        collect_sorted_rows(
            count_tokens(make_documents_df(spark, []), UnigramVocabulary({"a": -1.0}))
        )
        == []
    )
