"""Token ids for many texts at once, exactly as a ``tokenizers`` tokenizer gives them."""

from __future__ import annotations

import json
import os
import re
from itertools import pairwise
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quotemill.llm.batches import unflatten_bytes, flatten_bytes, lengths_to_offsets
from quotemill.llm.chunks import ChunkCache, split_into_chunks

ID_TYPE = np.dtype("<u4")

# A character that ends in any other byte is visible. The last white space in Unicode is U+3000.
_WHITESPACE_LAST_BYTES = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}

# A call of the tokenizer costs as much as a word does, so up to this many are strung together.
_CHUNKS_PER_STRING = 128

# The pattern by which byte-level tokenizers split a text, and the bytes that their vocabularies
# write as themselves. The other bytes are written as U+0100 and up.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Short texts in Latin script, on whose character classes all regex engines agree.
_PLAIN_TEXT_PATTERN = re.compile(r"[\t\n -~\xa1-\u024f]{,8192}")


class Encoder:
    """A tokenizer with a memory of the words that it has met."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._safe_cuts = _safe_cuts(self._tokenizer).ravel()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._added = list(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        self._by_ranks = (
            _to_tiktoken_encoding(self._tokenizer) if self._safe_cuts.any() else None
        )
        self._memo = ChunkCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, with no special ones added, and their offsets."""
        if not self._safe_cuts.any():
            return self._encode_whole(texts)
        data, offsets = flatten_bytes(texts)
        cuts = self._is_safe_cut(np.roll(data, 1), data)
        chunks, first_chunks = split_into_chunks(data, offsets, cuts)
        ids, id_offsets = flatten_bytes(self._memo.apply(self._encode_chunks, chunks))
        return ids.view(ID_TYPE), id_offsets[first_chunks] // ID_TYPE.itemsize

    def _is_safe_cut(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        return self._safe_cuts[before.astype(np.uint16) << 8 | after]

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Chunks may be joined wherever they could be cut. The tokens' sizes divide them again."""
        data, offsets = flatten_bytes(chunks)
        joins = self._is_safe_cut(data[offsets[:-1] - 1], data[offsets[:-1]])
        joins[::_CHUNKS_PER_STRING] = False
        strings = unflatten_bytes(data, offsets[np.append(~joins, True)]).view(
            pa.large_string()
        )
        ids, _ = self._encode_whole(strings)
        first_ids = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        return unflatten_bytes(ids, first_ids * ID_TYPE.itemsize)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # A task has one core, but the library would start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids, offsets = [], [0]
        for text in texts.to_pylist():
            is_plain = _PLAIN_TEXT_PATTERN.fullmatch(text) and not any(
                map(text.count, self._added)
            )
            if is_plain and self._by_ranks:
                ids += self._by_ranks.encode_ordinary(text)
            else:
                ids += self._tokenizer.encode_batch_fast(
                    [text], add_special_tokens=False
                )[0].ids
            offsets.append(len(ids))
        return np.array(ids, ID_TYPE), np.array(offsets)


def _to_tiktoken_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """A byte-level vocabulary for ``tiktoken``, which is three times as fast, if it gives the same.

    It does if the merges make their tokens in the order of the ids, and turn every token's own
    text into that token.
    """
    model = json.loads(tokenizer.to_str())["model"]
    if model["type"] != "BPE":
        return None
    vocabulary = model["vocab"]
    merged = [first + second for first, second in model["merges"]]
    in_order = all(vocabulary[a] < vocabulary[b] for a, b in pairwise(merged))
    if not in_order or any(
        len(tokenizer.model.tokenize(token)) > 1 for token in merged
    ):
        return None
    unprinted = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100))
    ranks = {
        token.translate(unprinted).encode("latin-1"): vocabulary[token]
        for token in (*ByteLevel.alphabet(), *merged)
    }
    return tiktoken.Encoding(
        "", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """How many bytes each id of a byte-level vocabulary stands for: one per character."""
    sizes = {number: len(token) for token, number in tokenizer.get_vocab().items()}
    for number, token in tokenizer.get_added_tokens_decoder().items():
        sizes[number] = len(token.content.encode())
    return np.array([sizes.get(number, 0) for number in range(max(sizes) + 1)])


def _safe_cuts(tokenizer: Tokenizer) -> np.ndarray:
    """For each byte and the next, whether cutting a text between them changes no token.

    The byte-level pattern always starts afresh at white space after something visible, and at
    punctuation after a letter. Any other kind of tokenizer gets its texts whole.
    """
    safe = np.zeros((256, 256), bool)
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    if (
        isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added
        )
    ):
        visible = sorted(set(range(256)) - _WHITESPACE_LAST_BYTES)
        safe[np.ix_(visible, list(b" \n"))] = True
        safe[np.ix_(list(ascii_letters.encode()), list(punctuation.encode()))] = True
    for token in added:
        for pair in pairwise(token.content.encode()):
            safe[pair] = False
    return safe
