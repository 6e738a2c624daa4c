"""Language identification using prediction by partial matching (PPM).

Each language has a tree of the byte contexts seen in its training texts. A text is assigned the language whose tree
would compress it to the fewest bits, using escape method C, full exclusion and static (non-adaptive) counts.

A byte n-gram (*gram*) is packed into one integer: a leading 1 followed by its bytes, oldest first. Shifting out the
last byte gives its context, which is its parent in the tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.llm.batches import flatten, iter_slices
from aerostrata.llm.corpus import (
    null_to_empty,
    unused_column_prefix,
    with_struct_fields,
)
from aerostrata.operators.materialize import checkpoint_and_measure

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_LANGUAGES = 512

_MAX_ORDER = 6
_ROOT = 1
_SLICE_BYTES = 2 << 20
_UNCOMPRESSED_BITS = 8


class ContextTree:
    """Counts of the n-grams of up to ``order`` + 1 bytes for one language."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        sort_indices = np.argsort(grams)
        self.order = order
        # The last node is a sentinel for unseen n-grams.
        self.grams = np.concatenate(
            [[_ROOT], grams[sort_indices], [np.iinfo(np.int64).max]]
        )
        self.counts = np.concatenate([[0], counts[sort_indices], [0]])
        parents = self._find(grams >> 8)
        suffixes = np.zeros_like(grams)
        for length in range(1, order + 1):
            mask = grams >> 8 * (length + 1) == _ROOT
            suffixes[mask] = _ngram_suffixes(grams[mask], length)
        self.escapes = np.bincount(parents, minlength=len(self.grams))
        self.totals = np.bincount(parents, counts, len(self.grams))
        # Exclusion totals: after an escape, the bytes seen in a context are not counted in the next shorter context.
        self.ruled_out = np.bincount(
            parents, self.counts[self._find(suffixes)], len(self.grams)
        )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the bits needed to encode the last byte of each n-gram given the preceding bytes."""
        bits = np.zeros(len(grams))
        excluded = np.zeros(len(grams))
        pending = np.ones(len(grams), bool)
        for length in range(self.order + 1, 0, -1):
            idx = np.flatnonzero(pending & (grams >> 8 * length > 0))
            context = self._find(_ngram_suffixes(grams[idx], length) >> 8)
            is_known = self.escapes[context] > 0
            idx, context = idx[is_known], context[is_known]
            count = self.counts[self._find(_ngram_suffixes(grams[idx], length))]
            escape = self.escapes[context]
            bits[idx] += np.log2(
                (self.totals[context] - excluded[idx] + escape)
                / np.where(count > 0, count, escape)
            )
            excluded[idx], pending[idx] = self.ruled_out[context], count == 0
        return bits + pending * np.log2(max(256 - self.escapes[0], 1))

    def _find(self, grams: np.ndarray) -> np.ndarray:
        idx = np.searchsorted(self.grams, grams)
        return np.where(self.grams[idx] == grams, idx, len(self.grams) - 1)


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (columns) under each language (rows)."""
        grams, offsets = _longest_ngrams(texts, self.order)
        encoded = pa.array(grams).dictionary_encode()
        unique_grams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        non_empty = np.flatnonzero(np.diff(offsets))
        bits = np.zeros((len(self.trees), len(texts)))
        for row, tree in zip(bits, self.trees.values()):
            row[non_empty] = np.add.reduceat(
                tree.code_lengths(unique_grams)[indices], offsets[non_empty]
            )
        return bits

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language of each text, returning the fields that :func:`identify_languages` adds."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        if self.trees:
            has_letters = pc.match_substring_regex(texts, LETTER).to_numpy(
                zero_copy_only=False
            )
            bits = self.code_lengths(texts)[:, has_letters]
            languages[has_letters] = np.array(list(self.trees), object)[
                bits.argmin(axis=0)
            ]
            scores[has_letters] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
            bits_per_byte[has_letters] = (
                bits.min(axis=0) / pc.binary_length(texts).to_numpy()[has_letters]
            )
        fields = [
            pa.array(languages, pa.string()),
            pa.array(scores),
            pa.array(bits_per_byte, mask=np.isnan(bits_per_byte)),
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "bits_per_byte"]
        )


def train(
    labelled: DataFrame, order: int = 3, sample_bytes: int = 2 << 20
) -> LanguageModel:
    """Train a model on rows with non-null ``text`` and ``lang``, ignoring empty texts and duplicates.

    Args:
        order: Maximum context length, in bytes.
        sample_bytes: Training text budget per language, which bounds the tree size. Whole texts are sampled
            in hash order until this many bytes are reached.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be between 0 and {_MAX_ORDER}")

    def count_ngrams(sample: pa.Table) -> pa.Table:
        longest, _ = _longest_ngrams(sample["text"].combine_chunks(), order)
        suffixes_by_length = (
            _ngram_suffixes(longest[longest >> 8 * length > 0], length)
            for length in range(1, order + 2)
        )
        grams, counts = np.hstack(
            [np.unique(suffixes, return_counts=True) for suffixes in suffixes_by_length]
        )
        return pa.table(
            {"lang": sample["lang"][:1], "grams": [grams], "counts": [counts]}
        )

    schema = "lang string, grams array<bigint>, counts array<bigint>"
    ngram_counts = (
        _sample_training_texts(labelled, sample_bytes)
        .groupBy("lang")
        .applyInArrow(count_ngrams, schema)
        .toArrow()
    )
    trees = {
        lang.as_py(): ContextTree(
            grams.values.to_numpy(), counts.values.to_numpy(), order
        )
        for lang, grams, counts in zip(*ngram_counts.sort_by("lang").columns)
    }
    return LanguageModel(trees, order)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a language prediction to each row, based only on its full ``text`` and without a shuffle.

    ``lang_pred`` is the language with the shortest code length, with ties broken by name. ``score`` is its posterior
    probability under a uniform prior, and ``bits_per_byte`` is the compression rate. Texts that are null or contain
    no letters get ``und``, 0 and null, as do all texts if the model has no languages.
    """
    return with_struct_fields(docs, _prediction(model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows with an identified language that scores at least ``min_score`` and needs at most 8 bits per byte."""
    prediction_col = unused_column_prefix(docs)
    is_accepted = (F.col(prediction_col)["score"] >= min_score) & (
        F.col(prediction_col)["bits_per_byte"] <= _UNCOMPRESSED_BITS
    )
    return (
        docs.withColumn(prediction_col, _prediction(model))
        .filter(is_accepted)
        .drop(prediction_col)
    )


def _prediction(model: LanguageModel) -> Column:
    @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(model.predict, iter_slices(batches, _SLICE_BYTES))

    return predict(null_to_empty("text"))


def _sample_training_texts(labelled: DataFrame, sample_bytes: int) -> DataFrame:
    text_bytes = F.octet_length("text")
    sample_key = F.xxhash64("text") / 2.0**64 + 0.5
    valid_texts = (
        labelled.select(F.col("lang").cast("string").alias("lang"), "text")
        .dropna()
        .filter(text_bytes > 0)
    )
    # Oversample by a factor of two, keeping at least one text; the running total then applies the exact limit.
    cutoff = F.greatest(2 * sample_bytes / F.sum(text_bytes), F.min(sample_key)).alias(
        "cutoff"
    )
    cutoffs, language_count = checkpoint_and_measure(
        valid_texts.groupBy("lang").agg(cutoff), F.count("*")
    )
    if language_count > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {language_count} values; a model holds at most {MAX_LANGUAGES} languages"
        )
    sampled = (
        valid_texts.join(F.broadcast(cutoffs), "lang")
        .filter(sample_key <= F.col("cutoff"))
        .select("lang", "text")
        .distinct()
    )
    preceding_bytes = (
        F.sum(text_bytes).over(Window.partitionBy("lang").orderBy(sample_key, "text"))
        - text_bytes
    )
    return (
        sampled.withColumn("before", preceding_bytes)
        .filter(F.col("before") < sample_bytes)
        .drop("before")
    )


def _longest_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte (up to ``order`` context bytes from the same text) and the text offsets."""
    data, offsets = flatten(texts)
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    grams = _ngram_suffixes(
        np.ndarray(len(data), ">i8", padded, strides=(1,)), order + 1
    )
    for position in range(order):
        idx = offsets[:-1][np.diff(offsets) > position] + position
        grams[idx] = _ngram_suffixes(grams[idx], position + 1)
    return grams, offsets


def _ngram_suffixes(grams: np.ndarray, length: int) -> np.ndarray:
    leading_bit = 1 << 8 * length
    return grams & (leading_bit - 1) | leading_bit
