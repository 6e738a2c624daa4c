"""Tokenize text with a per-task word cache to avoid re-encoding repeated words.

Byte-level tokenizers pre-tokenize text before applying merges, and some positions are always boundaries: where
whitespace follows a non-whitespace character, where punctuation follows a letter, and after a single newline. The
*words* between these boundaries can be encoded independently, and most of them repeat.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aerostrata.llm.batches import split_bytes, flatten

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SLICE_BYTES = 2 << 20
ID_LIST_TYPE = pa.list_(pa.int32())

# The characters with Unicode's White_Space property.
WHITE_SPACE = string.whitespace + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# ASCII punctuation, excluding characters commonly used in added tokens.
_BOUNDARY_PUNCTUATION = "".join(
    char for char in string.punctuation if char not in "<>[]|_/"
)
_REMEMBERED_BYTES = 16 << 20


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file as a JSON string. Defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def splits_at_words(config: dict) -> bool:
    """Return whether ``config`` describes a plain byte-level tokenizer whose tokens never cross word boundaries."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    may_span_words = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(WHITE_SPACE + _BOUNDARY_PUNCTUATION)
        for token in config["added_tokens"]
    )
    return (
        is_plain
        and not may_span_words
        and not config["normalizer"]
        and not config["model"].get("dropout")
    )


def is_single_pretoken(word: str) -> bool:
    """Return whether ``word`` is all letters after an optional leading space, and so needs no pre-tokenization."""
    return word.removeprefix(" ").isalpha()


def byte_level_alphabet() -> list[str]:
    """Return the byte-to-character table: visible Latin-1 characters map to themselves, the rest to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


class WordEncoder:
    """Text encoder with a word cache. Only cache misses are passed to ``encode_words``, in sorted order."""

    def __init__(self, encode_words: Callable[[list[str]], Iterable[list[int]]]):
        self._encode_words = encode_words
        self._forget()
        # Both lookup tables are indexed by a pair of consecutive bytes.
        spaces = list(string.whitespace.encode())
        self._breaks, self._ends_space = np.zeros((2, 256, 256), bool)
        self._breaks[:, spaces] = True
        self._breaks[spaces] = False
        self._breaks[
            np.ix_(
                list(string.ascii_letters.encode()),
                list(_BOUNDARY_PUNCTUATION.encode()),
            )
        ] = True
        for space in set(WHITE_SPACE) - set(string.whitespace):
            self._ends_space[tuple(space.encode()[-2:])] = True

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        data, offsets = flatten(texts)
        boundaries = self._cuts(data, offsets)
        words = split_bytes(data, boundaries).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._breaks.ravel()[byte_pairs]
        after_multibyte = np.flatnonzero(is_boundary[2:] & (data[1:] > 127))
        is_boundary[after_multibyte + 2] = ~self._ends_space.ravel()[
            byte_pairs[after_multibyte]
        ]
        is_boundary[offsets] = True
        is_boundary[1:-1] |= (
            is_boundary[:-2]
            & (data[:-1] == ord("\n"))
            & (data[1:] > ord(" "))
            & (data[1:] < 128)
        )
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(words.take(misses)).to_numpy()]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return self._ids.take(cache_indices)

    def _learn(self, words: pa.Array) -> None:
        ids, offsets = array("i"), array("i", [0])
        for token_ids in self._encode_words(
            words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        ):
            ids.fromlist(token_ids)
            offsets.append(len(ids))
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays(
            [self._ids, pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))]
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], ID_LIST_TYPE
        )
