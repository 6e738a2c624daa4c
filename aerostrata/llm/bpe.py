"""Linear-time byte-pair encoding (BPE) using dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*: encoding the pair's
concatenated bytes yields the same two tokens (van Antwerpen and Neubeck, 2024). Each prefix of a pre-token therefore
has exactly one possible last token: the suffix that is compatible with the last token of the preceding prefix. An
Aho-Corasick automaton enumerates those suffixes, and the token ids are recovered by backtracking over the last tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from aerostrata.llm.batches import split_bytes, flatten, iter_slices
from aerostrata.llm.corpus import null_to_empty
from aerostrata.llm.words import (
    SLICE_BYTES,
    WHITE_SPACE,
    WordEncoder,
    byte_level_alphabet,
    is_single_pretoken,
    read_tokenizer,
    splits_at_words,
)

# The regex that byte-level tokenizers use to split text into pre-tokens.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{WHITE_SPACE}\p{{L}}\p{{N}}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+"
)
_NUM_BYTE_TOKENS = 256
_PAIR_CACHE_SIZE = 1 << 15
_SLICE_IDS = 1 << 20


class Vocabulary:
    """A byte-level BPE vocabulary loaded from a tokenizer file.

    Tokens are identified internally by *rank*: the 256 byte tokens first, followed by the merges in priority order.

    Attributes:
        ids: Token ids from the tokenizer file, indexed by rank.
        added: Mapping from added token text to token id.
        spellings: Token bytes indexed by id, with a trailing empty entry for unknown ids.
    """

    def __init__(self, path: str | None = None):
        tokenizer = json.loads(read_tokenizer(path))
        model = tokenizer["model"]
        unsupported = any(
            model.get(key)
            for key in (
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        )
        if model["type"] != "BPE" or unsupported or not splits_at_words(tokenizer):
            raise ValueError(
                "the file does not describe a plain byte-level BPE tokenizer"
            )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        tokens = byte_level_alphabet() + ["".join(merge) for merge in merges]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self._parts = {
            rank: (ranks[left], ranks[right])
            for rank, (left, right) in enumerate(merges, _NUM_BYTE_TOKENS)
        }
        if len(ranks) < len(tokens) or any(
            max(pair) >= rank for rank, pair in self._parts.items()
        ):
            raise ValueError(
                "every token must come from a single merge of earlier tokens"
            )
        self._merged = {pair: rank for rank, pair in self._parts.items()}
        to_byte = {
            ord(token): byte for byte, token in enumerate(tokens[:_NUM_BYTE_TOKENS])
        }
        vocab = {
            token_id: token.translate(to_byte).encode("latin-1")
            for token, token_id in model["vocab"].items()
        }
        self.ids = [model["vocab"][token] for token in tokens]
        self.added = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        vocab.update((token_id, text.encode()) for text, token_id in self.added.items())
        self.spellings = pa.array(
            [vocab.get(token_id, b"") for token_id in range(max(vocab) + 2)],
            pa.large_binary(),
        )

    def spell(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        unknown_id = len(self.spellings) - 1
        offsets = id_lists.offsets.to_numpy()
        token_ids = id_lists.flatten().fill_null(unknown_id).to_numpy().view(np.uint32)
        data, byte_offsets = flatten(
            self.spellings.take(np.minimum(token_ids, unknown_id))
        )
        return split_bytes(data, byte_offsets[offsets - offsets[0]]).cast(pa.binary())

    def compatible(self, left: int, right: int) -> bool:
        """Check whether the concatenated bytes of two tokens encode back to the same pair."""
        return self._stay_apart(left, right, until=len(self.ids))

    def reachable(self) -> set[int]:
        """Return the ranks of tokens whose bytes encode back to the same token. Only these appear in encodings."""
        reachable_ranks = set(range(_NUM_BYTE_TOKENS))
        for rank, (left, right) in self._parts.items():
            if (
                left in reachable_ranks
                and right in reachable_ranks
                and self._stay_apart(left, right, until=rank)
            ):
                reachable_ranks.add(rank)
        return reachable_ranks

    def _stay_apart(self, left: int, right: int, until: int) -> bool:
        """Check that no merge across the token boundary takes priority, undoing merges in reverse rank order."""
        while self._merged.get((left, right), until) >= until:
            if left < _NUM_BYTE_TOKENS and right < _NUM_BYTE_TOKENS:
                return True
            if left > right:
                until, left = left, self._parts[left][1]
            else:
                # Equal-rank merges apply left to right, so a cross-boundary merge precedes the same merge on the right.
                until, right = right + 1, self._parts[right][0]
        return False


class SuffixAutomaton:
    """An Aho-Corasick automaton that finds all tokens that are suffixes of the bytes consumed so far.

    Attributes:
        moves: Transition table, keyed by ``state * 256 + byte``.
        fallbacks: Failure link from each state to its longest proper suffix, followed when there is no transition.
        matches: The ``(rank, length)`` of the tokens matched at each state, longest first.
    """

    def __init__(self, vocabulary: Vocabulary):
        token_bytes = vocabulary.spellings.take(vocabulary.ids).to_pylist()
        ranks = {token_bytes[rank]: rank for rank in vocabulary.reachable()}
        prefixes = sorted(
            {token[:length] for token in ranks for length in range(len(token) + 1)},
            key=len,
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.moves = {}
        self.fallbacks = [0]
        self.matches = [()]
        for prefix in prefixes[1:]:
            self.moves[states[prefix[:-1]] * _NUM_BYTE_TOKENS + prefix[-1]] = states[
                prefix
            ]
            suffix = prefix[1:]
            while suffix not in states:
                suffix = suffix[1:]
            exact_match = ((ranks[prefix], len(prefix)),) if prefix in ranks else ()
            self.fallbacks.append(states[suffix])
            self.matches.append(exact_match + self.matches[states[suffix]])


class PrefixTable:
    """Dynamic programming table of the automaton state and last token for each prefix of the current pre-token.

    Entries are reused when consecutive pre-tokens share a prefix, so sorted input avoids most recomputation.
    """

    def __init__(self, vocabulary: Vocabulary, automaton: SuffixAutomaton):
        self._vocabulary = vocabulary
        self._automaton = automaton
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(vocabulary.compatible)
        self._split = regex.compile(_PRETOKENIZE_PATTERN).findall
        self._split_recent = pre_tokenizers.Split(
            Regex(_PRETOKENIZE_PATTERN), "isolated"
        ).pre_tokenize_str
        added_pattern = "|".join(
            map(regex.escape, sorted(vocabulary.added, key=len, reverse=True))
        )
        self._added = regex.compile(f"({added_pattern or '(?!)'})")
        self._piece = b""
        self._states = [0]
        self._last = [None]

    def encode_all(self, texts: list[str]) -> Iterator[list[int]]:
        """Encode each text to a list of token ids."""
        has_added_tokens = self._added.search(" ".join(texts))
        return map(
            self._encode_with_added if has_added_tokens else self._encode_plain, texts
        )

    def _encode_with_added(self, text: str) -> list[int]:
        ids = []
        for i, part in enumerate(self._added.split(text)):
            ids += [self._vocabulary.added[part]] if i % 2 else self._encode_plain(part)
        return ids

    def _encode_plain(self, text: str) -> list[int]:
        ids = []
        last_tokens = self._last
        rank_to_id = self._vocabulary.ids
        for pretoken in reversed(self._pieces(text)):
            self._fill(pretoken.encode())
            end = len(last_tokens) - 1
            while end:
                rank, length = last_tokens[end]
                ids.append(rank_to_id[rank])
                end -= length
        ids.reverse()
        return ids

    def _pieces(self, text: str) -> list[str]:
        if is_single_pretoken(text):
            return [text]
        if text.strip().isprintable():
            return self._split(text)
        # Fall back to the tokenizers library to classify characters newer than Python's Unicode tables.
        return [pretoken for pretoken, _ in self._split_recent(text)]

    def _fill(self, pretoken: bytes) -> None:
        states = self._states
        last_tokens = self._last
        is_compatible = self._compatible
        transitions = self._automaton.moves
        failure_links = self._automaton.fallbacks
        matches = self._automaton.matches
        common_prefix_len = 0
        for byte, cached_byte in zip(pretoken, self._piece):
            if byte != cached_byte:
                break
            common_prefix_len += 1
        del states[common_prefix_len + 1 :], last_tokens[common_prefix_len + 1 :]
        self._piece, state = pretoken, states[-1]
        for byte in pretoken[common_prefix_len:]:
            while (
                transition_key := state * _NUM_BYTE_TOKENS + byte
            ) not in transitions:
                state = failure_links[state]
            state = transitions[transition_key]
            for match in matches[state]:
                prev_token = last_tokens[-match[1]]
                if prev_token is None or is_compatible(prev_token[0], match[0]):
                    break
            states.append(state)
            last_tokens.append(match)


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text to token ids without truncation. Null and empty strings produce an empty array.

    No special tokens are inserted, but added tokens that appear in the text are mapped to their ids.
    """
    automaton = SuffixAutomaton(vocabulary)

    @F.arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, vocabulary, automaton)

    return bpe_encode(F.make_valid_utf8(null_to_empty(text)))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including added tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """

    @F.arrow_udf("binary")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(vocabulary.spell, iter_slices(batches, _SLICE_IDS))

    return F.make_valid_utf8(
        bpe_decode(F.coalesce(ids, F.array()).cast("array<int>")).cast("string")
    )


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode and decode text in one Python worker instead of two, returning a struct of ``ids`` and ``decoded``."""
    automaton = SuffixAutomaton(vocabulary)

    @F.arrow_udf("ids array<int>, decoded string")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode_batches(batches, vocabulary, automaton):
            yield pa.StructArray.from_arrays(
                [ids, vocabulary.spell(ids).cast(pa.string())], ["ids", "decoded"]
            )

    return bpe_round_trip(F.make_valid_utf8(null_to_empty(text)))


def _encode_batches(
    batches: Iterator[pa.Array], vocabulary: Vocabulary, automaton: SuffixAutomaton
) -> Iterator[pa.ListArray]:
    return map(
        WordEncoder(PrefixTable(vocabulary, automaton).encode_all),
        iter_slices(batches, SLICE_BYTES),
    )
