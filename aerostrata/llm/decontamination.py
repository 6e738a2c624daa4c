"""Detect benchmark contamination in documents using a set similarity join with prefix filtering.

Each sliding *window* of a benchmark item is a set of word shingles with their offsets. It matches a document span of
the same length that contains enough of them. A span that contains *k* of *m* shingles must contain at least one of
any *m - k + 1*, so only that many are joined: the window's *prefix*, with shingles sorted by ascending corpus
frequency. This keeps common phrases from generating candidates. Candidates that fall within the document's bounds
are then verified against the actual words.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.llm.corpus import (
    join_lookup,
    digest,
    lower_ascii,
    selective_join,
    null_to_empty,
    unused_column_prefix,
)
from aerostrata.operators.joins import enrich
from aerostrata.operators.materialize import (
    broadcast_if_small,
    checkpoint,
    checkpoint_and_measure,
)

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
MAX_HIT_PERCENT = 5

# Words are delimited by non-alphanumeric ASCII characters.
_WORD = (
    "[^"
    + re.escape("".join(char for char in map(chr, range(128)) if not char.isalnum()))
    + "]+"
)


def measure_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, **options
) -> DataFrame:
    """Add contamination metrics for each row's ``text``. ``options`` are passed to :func:`find_overlaps`.

    Adds ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated``. Null and empty texts have zero words and are
    not flagged. Results depend only on the text, so duplicate rows and rows with null ids each get a result.
    """
    return join_lookup(
        docs_df,
        digest("text"),
        find_overlaps(docs_df, benchmark_df, **options),
        lambda overlap: {
            "n_words": F.regexp_count(null_to_empty("text"), F.lit(_WORD)).cast(
                "bigint"
            ),
            "hit_words": F.coalesce(overlap["hit_words"], F.array()),
            "item_ids": F.coalesce(overlap["item_ids"], F.array()),
            "contaminated": F.coalesce(overlap["contaminated"], F.lit(False)),
        },
    )


def decontaminate(docs_df: DataFrame, benchmark_df: DataFrame, **options) -> DataFrame:
    """Drop rows whose ``text`` is flagged as contaminated by :func:`find_overlaps`, leaving the rest unchanged."""
    key_col = unused_column_prefix(docs_df)
    contaminated_df = (
        find_overlaps(docs_df, benchmark_df, **options)
        .filter("contaminated")
        .select(F.col("digest").alias(key_col))
    )
    return docs_df.join(
        broadcast_if_small(contaminated_df),
        digest("text") == F.col(key_col),
        "left_anti",
    )


def find_overlaps(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    containment_percent: int = 100,
    max_hit_percent: int = MAX_HIT_PERCENT,
) -> DataFrame:
    """Return one row per distinct text that matches a window from ``benchmark_df`` (``item_id``, ``text``).

    The output columns are the text's ``digest``, ``hit_words`` (zero-based positions of matched words), ``item_ids``
    (sorted strings) and a ``contaminated`` flag. Matching is case-insensitive for ASCII letters only. An item shorter
    than the window size forms a single window, and an item with no words is ignored. Rows with the same ``item_id``
    are treated as one item. Items with a null id count toward ``hit_words`` but are omitted from ``item_ids``.

    Args:
        containment_percent: Percentage of a window's shingles that must match at their offsets; 100 is an exact match.
        max_hit_percent: A text is flagged as contaminated when at least this percentage of its words is matched.
    """
    if not (0 < containment_percent <= 100 and window_words > 0 and shingle_words > 0):
        raise ValueError(
            "sizes must be positive, and containment_percent between 1 and 100"
        )

    def min_matches(length: Column) -> Column:
        return F.ceil(_shingle_count(length, shingle_words) * containment_percent / 100)

    shingle_size = F.least(F.size("window"), F.lit(shingle_words))
    windows_df, sizes = checkpoint_and_measure(
        _benchmark_windows(benchmark_df, window_words), F.collect_set(shingle_size)
    )
    window_shingles_df = checkpoint(
        _window_shingles(windows_df.select("window").distinct(), shingle_words)
    )
    texts_df = docs_df.select(digest("text").alias("digest"), "text")
    doc_shingles_df = _text_shingles(texts_df, sorted(sizes) or [shingle_words])
    occurrences_df = checkpoint(
        selective_join(
            doc_shingles_df, window_shingles_df.select("shingle").distinct(), "shingle"
        )
    )

    length = F.size("window")
    start = (F.col("position") - F.col("offset")).alias("start")
    rarest_first = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "shingle", "offset"
    )
    prefixes_df = (
        window_shingles_df.join(
            occurrences_df.groupBy("shingle").count(), "shingle", "left"
        )
        .withColumn("rank", F.row_number().over(rarest_first))
        .filter(
            (
                F.col("rank")
                <= _shingle_count(length, shingle_words) - min_matches(length) + 1
            )
            & (F.col("count") > 0)
        )
    )
    candidates_df = checkpoint(
        enrich(
            occurrences_df,
            prefixes_df.select("shingle", "offset", "window"),
            ["shingle"],
            "inner",
        )
        .filter(
            (length <= F.col("n_words")) & start.between(0, F.col("n_words") - length)
        )
        .groupBy("digest")
        .agg(F.collect_set(F.struct(start, "window")).alias("candidates"))
    )

    def is_match(candidate: Column) -> Column:
        window = candidate["window"]
        return _count_matching_shingles(
            F.col("words"), candidate["start"], window, shingle_words
        ) >= min_matches(F.size(window))

    candidate_texts_df = selective_join(
        texts_df, candidates_df.select("digest"), "digest"
    ).dropDuplicates(["digest"])
    matches_df = (
        candidate_texts_df.select(
            "digest", _words(lower_ascii(F.col("text"))).alias("words")
        )
        .join(candidates_df, "digest")
        .select(
            "digest",
            F.size("words").alias("n_words"),
            F.inline(F.filter("candidates", is_match)),
        )
    )
    hit_positions = F.array_distinct(
        F.flatten(F.collect_set(F.sequence("start", F.col("start") + length - 1)))
    )
    return (
        enrich(matches_df, windows_df, ["window"], "inner")
        .groupBy("digest", "n_words")
        .agg(
            F.sort_array(hit_positions).alias("hit_words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .withColumn(
            "contaminated",
            100.0 * F.size("hit_words") >= float(max_hit_percent) * F.col("n_words"),
        )
        .drop("n_words")
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(_WORD), 0)


def _benchmark_windows(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"),
        _words(lower_ascii(F.col("text"))).alias("words"),
    )
    starts = F.sequence(F.lit(1), _shingle_count(F.size("words"), window_words))
    windows = F.transform(starts, lambda start: F.slice("words", start, window_words))
    return (
        items_df.filter(F.size("words") > 0)
        .select("item_id", F.explode(windows).alias("window"))
        .distinct()
    )


def _window_shingles(windows_df: DataFrame, shingle_words: int) -> DataFrame:
    ngrams_df = _explode_word_ngrams(
        windows_df, "window", F.col("window"), shingle_words
    )
    complete_df = ngrams_df.filter(
        F.col("position") < _shingle_count(F.col("n_words"), shingle_words)
    )
    return complete_df.select(
        "window",
        F.col("position").alias("offset"),
        _shingle_hash(shingle_words).alias("shingle"),
    )


def _text_shingles(texts_df: DataFrame, sizes: list[int]) -> DataFrame:
    """Generate shingles of each size at every position. Multiple sizes are only needed for very short items."""
    ngrams_df = _explode_word_ngrams(
        texts_df, "digest", _words(F.col("text")), sizes[-1]
    )
    return ngrams_df.select(
        "digest",
        "n_words",
        "position",
        F.explode(F.array(*map(_shingle_hash, sizes))).alias("shingle"),
    )


def _explode_word_ngrams(
    df: DataFrame, key: str, words: Column, size: int
) -> DataFrame:
    """Explode to one row per word, where ``run`` is the n-gram of ``size`` word hashes starting at that word.

    Words are hashed after Unicode lowercasing, which is cheaper than ASCII-only lowercasing and can only add
    candidates.
    """
    hashed_df = df.select(
        key, F.transform(words, lambda word: F.xxhash64(F.lower(word))).alias("hashes")
    )
    shifted = (
        F.slice("hashes", i + 1, F.size("hashes")).alias(f"word{i}")
        for i in range(size)
    )
    ngrams = F.posexplode(F.arrays_zip(*shifted)).alias("position", "run")
    return hashed_df.select(key, F.size("hashes").alias("n_words"), "hashes").select(
        key, "n_words", ngrams
    )


def _shingle_hash(size: int) -> Column:
    return F.xxhash64(*(f"run.word{i}" for i in range(size)))


def _shingle_count(length: Column, size: int) -> Column:
    return F.greatest(length - size + 1, F.lit(1))


def _count_matching_shingles(
    words: Column, start: Column, window: Column, shingle_words: int
) -> Column:
    """Count the shingles of ``window`` that match ``words`` at the same offset relative to ``start``."""
    size = F.least(F.size(window), F.lit(shingle_words))
    positions = F.sequence(F.lit(1), _shingle_count(F.size(window), shingle_words))
    return F.size(
        F.filter(
            positions,
            lambda pos: F.slice(words, start + pos, size) == F.slice(window, pos, size),
        )
    )
