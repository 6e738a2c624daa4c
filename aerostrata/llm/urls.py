"""Filter URLs using rules and the likelihood ratio of two character-level language models.

One Markov model is fitted to allowed URLs and one to blocked URLs. Each interpolates all context lengths up to its
order with Witten-Bell smoothing, so rarely observed contexts get less weight. A URL's score is the difference between
its two per-character log-likelihoods, calibrated to a probability on held-out URLs.

The n-gram counts cover all training URLs and stay distributed in a DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.corpus import join_lookup, digest, lower_ascii, null_to_empty
from aerostrata.operators.joins import enrich
from aerostrata.operators.materialize import broadcast_if_small, checkpoint_and_measure

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHARACTER_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 5
_MIN_VARIANCE = 1e-4
# Log ratios are summed as fixed-point integers so that scores do not depend on summation order.
_UNITS_PER_NAT = 1e9


@dataclass(frozen=True)
class UrlModel:
    """Both Markov models, plus the linear calibration from a log ratio to the log-odds of being allowed.

    Attributes:
        counts: One row per n-gram ``seen`` of up to ``order`` + 1 characters. The ``allow`` and ``block`` structs hold
            its ``count``, its ``total`` occurrences as a context and its number of distinct ``followers``.
    """

    counts: DataFrame
    order: int
    slope: float = 0.0
    intercept: float = 0.0


def filter_urls(
    pages: DataFrame, rules: DataFrame, order: int = 3, min_probability: float = 0.5
) -> DataFrame:
    """Classify each ``url`` using ``rules``, falling back to a model trained on the URLs that matched a rule.

    Adds the columns from :func:`apply_rules` and :func:`score_urls`. Every row gets a ``verdict``: the matching rule's
    if there is one, else ``allow`` if its probability is at least ``min_probability``, else ``block``.
    """
    labelled = apply_rules(pages, rules)
    scored = score_urls(labelled, train(labelled, order))
    model_verdict = F.when(
        F.col("allow_probability") >= min_probability, ALLOW
    ).otherwise(BLOCK)
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    ``rules`` has ``host``, ``path`` and ``verdict`` columns; rules containing nulls are ignored. A rule matches its
    host and all subdomains when its path is a prefix of the URL's. Ties go to block rules, then to the
    lexicographically greatest rule. A URL that is null or lacks ``://`` gets an empty host and path.
    """
    host = lower_ascii(F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH, 1))
    path = F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH, 2)
    rules = rules.select(
        lower_ascii(F.col("host")).alias("domain"),
        F.col("path").alias("prefix"),
        "verdict",
    ).dropna()
    max_lengths = F.array(
        F.max(F.size(F.split("domain", r"\."))), F.max(F.length("prefix"))
    )
    rules, (max_labels, max_prefix_length) = checkpoint_and_measure(rules, max_lengths)

    # Truncate hosts and paths to the longest that any rule can match, regardless of URL length.
    domains = F.array(
        *(
            F.substring_index("host", ".", -n_labels)
            for n_labels in range(1, (max_labels or 1) + 1)
        )
    )
    path_prefix = F.left(path, F.lit(max_prefix_length or 0))
    parsed_urls = pages.select(
        digest("url").alias("digest"), host.alias("host"), path_prefix.alias("path")
    )
    candidates = parsed_urls.select(
        "digest", "path", F.explode(F.array_distinct(domains)).alias("domain")
    )
    matches = enrich(candidates, rules.distinct(), ["domain"], "inner").filter(
        F.startswith("path", "prefix")
    )
    rule = F.concat("domain", "prefix").alias("rule")
    longest_matches = matches.groupBy("digest").agg(
        F.max(F.struct(F.length(rule), "verdict", rule)).alias("best")
    )
    return join_lookup(
        pages,
        digest("url"),
        longest_matches.select("digest", "best.rule", "best.verdict"),
        lambda match: {
            "host": host,
            "path": path,
            "rule": match["rule"],
            "verdict": match["verdict"],
        },
    )


def train(labelled: DataFrame, order: int = 3) -> UrlModel:
    """Train a model on each distinct ``url`` whose ``verdict`` is ``allow`` or ``block``.

    One fifth of the URLs is held out for calibration, which assumes normally distributed scores with a shared variance
    and equal class priors. If either class has no held-out URLs, the raw log ratio is used as the log-odds. If either
    class has no training URLs, the classes cannot be compared and every probability is 0.5.
    """
    urls = labelled.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        null_to_empty("url").alias("url"), "verdict"
    )
    held_out = F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0
    urls, train_labels = checkpoint_and_measure(
        urls.distinct(), F.collect_set(F.when(~held_out, F.col("verdict")))
    )
    counts = broadcast_if_small(_count_ngrams(urls.filter(~held_out), order))
    if len(train_labels) < 2:
        return UrlModel(counts, order)

    uncalibrated = UrlModel(counts, order, slope=1.0)
    scores_by_class = _log_ratios(
        urls.filter(held_out), uncalibrated, "verdict"
    ).groupBy("verdict")
    class_stats = sorted(
        scores_by_class.agg(F.avg("log_ratio"), F.var_pop("log_ratio")).collect()
    )
    if len(class_stats) < 2:
        return uncalibrated
    (_, allow_mean, allow_variance), (_, block_mean, block_variance) = class_stats
    slope = max(allow_mean - block_mean, 0.0) / max(
        (allow_variance + block_variance) / 2, _MIN_VARIANCE
    )
    return UrlModel(
        counts, order, round(slope, 9), round(-slope * (allow_mean + block_mean) / 2, 9)
    )


def score_urls(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Add the per-character ``log_ratio`` and the ``allow_probability`` of each full ``url``.

    Each distinct URL is scored once. Nulls are treated as empty strings.
    """

    def build_score_columns(match: Column) -> dict[str, Column]:
        log_odds = model.slope * match["log_ratio"] + model.intercept
        return {
            "log_ratio": match["log_ratio"],
            "allow_probability": 1 / (1 + F.exp(-log_odds)),
        }

    urls = pages.select(null_to_empty("url").alias("url")).distinct()
    return join_lookup(
        pages, digest("url"), _log_ratios(urls, model), build_score_columns
    )


def _explode_ngrams(order: int) -> Column:
    """Explode ``url`` into n-grams: each character and the end marker, with the ``order`` preceding characters."""
    padded = F.concat(F.lit(_START * order), "url", F.lit(_END))
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    ).alias("gram")


def _explode_suffixes(order: int) -> Column:
    """Explode ``gram`` into suffixes: its last character with ``depth`` characters of context."""
    suffixes = (F.right("gram", F.lit(depth + 1)) for depth in range(order + 1))
    return F.posexplode(F.array(*suffixes)).alias("depth", "ending")


def _context() -> Column:
    return F.left("ending", "depth")


def _count_ngrams(urls: DataFrame, order: int) -> DataFrame:
    ngram_counts = (
        urls.select("verdict", _explode_ngrams(order))
        .groupBy("verdict", "gram")
        .count()
    )
    suffixes = ngram_counts.select("verdict", "count", _explode_suffixes(order))
    events = suffixes.groupBy("verdict", "ending", "depth").agg(
        F.sum("count").alias("count")
    )
    by_role = events.select(
        "verdict",
        "count",
        F.posexplode(F.array("ending", _context())).alias("as_context", "seen"),
    )

    def aggregate_counts(verdict: str) -> Column:
        is_event, is_context = (
            (F.col("verdict") == verdict) & (F.col("as_context") == role)
            for role in (0, 1)
        )
        return F.struct(
            F.sum(F.when(is_event, F.col("count"))).alias("count"),
            F.sum(F.when(is_context, F.col("count"))).alias("total"),
            F.count_if(is_context).alias("followers"),
        ).alias(verdict)

    return by_role.groupBy("seen").agg(aggregate_counts(ALLOW), aggregate_counts(BLOCK))


def _log_ratios(urls: DataFrame, model: UrlModel, *extra_cols: str) -> DataFrame:
    """Compute each URL's ``log_ratio``, keyed by ``digest``. Smoothing runs once per distinct n-gram."""
    ngrams = urls.withColumn("digest", digest("url")).select(
        "digest", *extra_cols, _explode_ngrams(model.order)
    )
    counts = model.counts.select("seen", F.struct(ALLOW, BLOCK))
    levels = (
        ngrams.select("gram")
        .distinct()
        .select("gram", _explode_suffixes(model.order))
        .withColumn("before", _context())
        .join(counts.toDF("ending", "event"), "ending", "left")
        .join(counts.toDF("before", "context"), "before", "left")
        .groupBy("gram")
        .agg(
            F.sort_array(F.collect_list(F.struct("depth", "event", "context"))).alias(
                "levels"
            )
        )
    )

    def probability(verdict: str) -> Column:
        def interpolate(backoff: Column, level: Column) -> Column:
            count = F.coalesce(level["event"][verdict]["count"], F.lit(0))
            context = level["context"][verdict]
            smoothed = F.try_divide(
                count + context["followers"] * backoff,
                context["total"] + context["followers"],
            )
            return F.coalesce(smoothed, backoff)

        return F.aggregate("levels", F.lit(_UNSEEN_CHARACTER_PROBABILITY), interpolate)

    scaled_log_ratio = (
        (F.log(probability(ALLOW) / probability(BLOCK)) * _UNITS_PER_NAT)
        .cast("bigint")
        .alias("units")
    )
    scored = enrich(ngrams, levels.select("gram", scaled_log_ratio), ["gram"], "inner")
    return scored.groupBy("digest", *extra_cols).agg(
        (F.sum("units") / F.count("*") / _UNITS_PER_NAT).alias("log_ratio")
    )
