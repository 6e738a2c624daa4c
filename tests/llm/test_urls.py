"""URL rules match as specified, and character models agree with a Witten-Bell reference. All URLs are synthetic."""

import math
from collections import Counter, defaultdict

import pytest
import xxhash

from aerostrata.llm import queries, urls
from tests.comparison import assert_matches_sql_definition, get_data_folder
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    generate_text,
    table,
    with_conflicting_columns,
)

URL_TOKENS_BY_LABEL = {"allow": "news wiki doc sci /", "block": "xx 88 bet win -"}


def generate_labelled_urls(verdict, seeds):
    return [
        (
            f"http://{generate_text(seed, 3, URL_TOKENS_BY_LABEL[verdict]).replace(' ', '.')}.test/{seed}",
            verdict,
        )
        for seed in seeds
    ]


LABELLED_URLS = generate_labelled_urls("allow", range(120)) + generate_labelled_urls(
    "block", range(60)
)


def make_pages_df(spark, page_urls):
    return with_conflicting_columns(
        table(spark, enumerate(page_urls), "page_id bigint, url string")
    )


def rules(spark, rows=queries.URL_RULES):
    return table(spark, rows, "host string, path string, verdict string")


def extract_char_ngrams(url):
    padded = f"\2\2\2{url}\3"
    return [(padded[i - 3 : i], padded[i]) for i in range(3, len(padded))]


def reference_log_likelihood(training_urls, url):
    counts_by_context = defaultdict(Counter)
    for context, character in (
        ngram
        for training_url in training_urls
        for ngram in extract_char_ngrams(training_url)
    ):
        for start in range(4):
            counts_by_context[context[start:]][character] += 1
    log_probs = []
    for context, character in extract_char_ngrams(url):
        probability = 1 / 256
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in (3, 2, 1, 0))
        ):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        log_probs.append(math.log(probability))
    return sum(log_probs) / len(log_probs)


@pytest.fixture(scope="module")
def model(spark):
    rows = [*LABELLED_URLS, *LABELLED_URLS[:20], ("http://unlabelled.test", None)]
    return urls.train(table(spark, rows, "url string, verdict string"))


def test_longest_matching_rule_takes_precedence(spark, either_size):
    cases = {
        "https://WWW.Example.NET/en/Page?x=/#y": (
            "www.example.net",
            "/en/Page",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://É.org/fr/a://b": ("É.org", "/fr/a://b", "org/fr/", "allow"),
        "http://a.b.example.com/de/"
        + "x" * 50_000: ("a.b.example.com", "/de/" + "x" * 50_000, "example.com/de/"),
        "http://example.net?/en/": ("example.net", "", None),
        "http://example.net:80/": ("example.net:80", "/", None),
        "example.net/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    verdicts_df = urls.filter_urls(
        make_pages_df(spark, [*cases, *cases]),
        rules(spark, [*queries.URL_RULES * 2, (None, "/", None)]),
    )
    rows = verdicts_df.collect()
    assert len(rows) == 2 * len(cases)
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict)[
            : len(cases[row.url])
        ] == cases[row.url]
        assert row.rule or row.verdict == (
            "allow" if row.allow_probability >= 0.5 else "block"
        )
    assert_conflicting_columns_preserved(rows)
    assert_no_python_udfs(verdicts_df)


def test_log_ratios_match_reference_models(spark, model):
    def is_in_training_split(url):
        return (
            int.from_bytes(xxhash.xxh64_digest(url.encode(), 42), "big", signed=True)
            % 5
        )

    training_urls = {
        label: [
            url
            for url, verdict in LABELLED_URLS
            if verdict == label and is_in_training_split(url)
        ]
        for label in URL_TOKENS_BY_LABEL
    }
    page_urls = [
        LABELLED_URLS[0][0],
        LABELLED_URLS[-1][0],
        "ftp://new\N{GRINNING FACE}s\n.bet",
        "",
        None,
    ]
    for row in urls.score_urls(make_pages_df(spark, page_urls), model).collect():
        allow_score, block_score = (
            reference_log_likelihood(training_urls[label], row.url or "")
            for label in URL_TOKENS_BY_LABEL
        )
        assert row.log_ratio == pytest.approx(allow_score - block_score, abs=1e-8)


def test_held_out_accuracy(spark, model):
    held_out = dict(
        generate_labelled_urls("allow", range(1000, 1100))
        + generate_labelled_urls("block", range(1000, 1100))
    )
    rows = urls.score_urls(make_pages_df(spark, held_out), model).collect()
    errors = [
        abs(row.allow_probability - (held_out[row.url] == "allow")) for row in rows
    ]
    assert (
        len(rows) == 200
        and sum(error > 0.5 for error in errors) <= 2
        and sum(errors) < 4
    )


def test_model_blocks_nothing_unless_trained_on_both_classes(spark):
    page_urls = [f"http://{number}.net/" for number in range(10)] + ["http://1.org/"]
    for rule_rows, expected_verdicts in (
        ([], ["allow"] * 11),
        (queries.URL_RULES, ["block"] * 10 + ["allow"]),
    ):
        rows = sorted(
            urls.filter_urls(
                make_pages_df(spark, page_urls), rules(spark, rule_rows)
            ).collect()
        )
        assert [row.verdict for row in rows] == expected_verdicts


def test_handles_empty_input(spark):
    assert urls.filter_urls(make_pages_df(spark, []), rules(spark)).collect() == []


def test_sample_corpus_matches_sql_definition(spark):
    folder = get_data_folder("sf0.01")
    matches = queries.url_verdicts(spark, folder).select(
        "page_id", "host", "path", "rule"
    )
    assert_matches_sql_definition(matches, "url_rule_matches", folder)
