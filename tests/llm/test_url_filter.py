"""Tests that matching rules take precedence and model scores match a Witten-Bell reference. All URLs are synthetic."""

import random
from collections import Counter, defaultdict
from math import log

import pytest
from pyspark.sql.functions import lit

from heliolake.llm import queries, url_filter
from heliolake.llm.url_filter import ALLOW, BLOCK
from heliolake.session import create_small_dataframe
from tests.llm.building import collect_sorted

PAGE_SCHEMA = "page_id long, url string"
URL_RULE_CASES = [
    ("https://A.Example.ORG/es/x?q=/1#f", "a.example.org", "/es/x", "example.org/es/"),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1"),
    ("http://example.org/en/2", "example.org", "/en/2", "org/"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/"),
    ("http://org/", "org", "/", "org/"),
    ("http://example.org", "example.org", "", None),
    ("http://example.org?to=/es/", "example.org", "", None),
    ("http://example.org:80/es/", "example.org:80", "/es/", None),
    ("http://É.com/FR/", "É.com", "/FR/", None),
    ("a\nb://x.com/de/\nc://y.org/", "x.com", "/de/\nc://y.org/", "com/de/"),
    (
        "http://x.com/fr/" + "long" * 50_000,
        "x.com",
        "/fr/" + "long" * 50_000,
        "com/fr/",
    ),
    ("example.org/es/\x02\x03", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def generate_urls(count: int, domain: str, spam: bool, seed: int) -> list[str]:
    rng = random.Random(seed)
    words = (
        "casino win pills free 777" if spam else "library news garden wiki free"
    ).split()
    hosts = ("-".join(rng.sample(words, 3)) for _ in range(count))
    return [f"http://{host}.{domain}/{rng.randrange(999)}" for host in hosts]


def fit_witten_bell(urls_by_verdict: dict[str, list[str]], order: int, min_count: int):
    ngram_counts = {verdict: defaultdict(Counter) for verdict in urls_by_verdict}
    for verdict, examples in urls_by_verdict.items():
        for text in (f"\x02{url}\x03" for url in examples):
            for pos in range(1, len(text)):
                for size in range(min(order, pos) + 1):
                    ngram_counts[verdict][text[pos - size : pos]][text[pos]] += 1

    def log_probability(verdict: str, text: str, pos: int) -> float:
        probability = 1 / 256
        for context in (text[pos - size : pos] for size in range(min(order, pos) + 1)):
            next_char_counts = ngram_counts[verdict][context]
            if (
                next_char_counts
                and sum(counts[context].total() for counts in ngram_counts.values())
                >= min_count
            ):
                probability = (
                    next_char_counts[text[pos]] + len(next_char_counts) * probability
                ) / (next_char_counts.total() + len(next_char_counts))
        return log(probability)

    def score(url: str) -> float:
        text = f"\x02{url}\x03"
        positions = range(1, len(url) + 2)
        log_ratios = (
            log_probability(BLOCK, text, pos) - log_probability(ALLOW, text, pos)
            for pos in positions
        )
        return sum(log_ratios) / len(positions)

    return score


def test_parses_and_classifies_edge_case_urls(spark):
    rows = [(page_id, url) for page_id, (url, *_) in enumerate(URL_RULE_CASES)]
    pages_df = create_small_dataframe(
        spark, [*rows, rows[-1], (None, None)], PAGE_SCHEMA
    ).withColumn("host", lit("unrelated"))
    classified_rows = collect_sorted(
        url_filter.classify_urls(pages_df, queries.URL_RULES), "page_id"
    )
    expected = [
        case[1:] for case in (*URL_RULE_CASES, URL_RULE_CASES[-1], URL_RULE_CASES[-1])
    ]
    assert [
        (row["host"], row["path"], row["rule"]) for row in classified_rows
    ] == expected
    for row in classified_rows:
        assert row["verdict"] == queries.URL_RULES.get(
            row["rule"], BLOCK if row["p_block"] > 0.5 else ALLOW
        )


def test_scores_match_reference_model_and_generalise(strained):
    labeled_urls = generate_urls(150, "a.test", False, 1) + generate_urls(
        60, "b.test", True, 2
    )
    unlabeled_urls = generate_urls(40, "c.test", False, 3) + generate_urls(
        40, "c.test", True, 4
    )
    pages_df = create_small_dataframe(
        strained, list(enumerate([*unlabeled_urls, "ü", *labeled_urls])), PAGE_SCHEMA
    )
    classified_rows = collect_sorted(
        url_filter.classify_urls(pages_df, {"a.test/": ALLOW, "b.test/": BLOCK}),
        "page_id",
    )

    train_df = pages_df.where(
        f"pmod(xxhash64(url), {url_filter.CALIBRATION_FOLDS}) != 0"
    )
    train_urls = {row.url for row in train_df.collect()}
    domains = {ALLOW: ".a.test/", BLOCK: ".b.test/"}
    score = fit_witten_bell(
        {
            verdict: [url for url in train_urls if domain in url]
            for verdict, domain in domains.items()
        },
        4,
        5,
    )
    assert [row["score"] for row in classified_rows] == pytest.approx(
        [score(row["url"]) for row in classified_rows]
    )
    assert [row["verdict"] for row in classified_rows[:80]] == [ALLOW] * 40 + [
        BLOCK
    ] * 40


def test_rare_host_ngrams_are_retained_in_imbalanced_data(strained):
    common_rows = [
        (f"http://library.test/{'shelf/' * 30}{i}", ALLOW) for i in range(6000)
    ]
    rare_rows = [(f"http://zqxj.test/{i}", BLOCK) for i in range(12)]
    model = url_filter.fit(
        create_small_dataframe(
            strained, common_rows + rare_rows, "url string, verdict string"
        )
    )
    weights = dict(model.weights.collect())
    assert weights.get("zqxj.", 0) > 0


def test_allows_all_urls_when_there_are_no_blocked_examples(spark):
    pages_df = create_small_dataframe(
        spark,
        list(enumerate(["ftp://other", *generate_urls(20, "org", False, 1)])),
        PAGE_SCHEMA,
    )
    classified_df = url_filter.classify_urls(pages_df, queries.URL_RULES)
    assert classified_df.select("verdict", "score").distinct().collect() == [(ALLOW, 0)]


def test_block_takes_precedence_for_equal_length_rules(spark):
    pages_df = create_small_dataframe(spark, [(1, "http://a.org/bc")], PAGE_SCHEMA)
    assert (
        url_filter.apply_rules(pages_df, {"a.org/": ALLOW, "org/bc": BLOCK})
        .first()
        .verdict
        == BLOCK
    )
    assert url_filter.apply_rules(pages_df, {}).first().verdict is None
    with pytest.raises(ValueError):
        url_filter.apply_rules(pages_df, {"org": ALLOW})


def test_empty_input_returns_no_rows(spark):
    assert (
        url_filter.classify_urls(
            create_small_dataframe(spark, [], PAGE_SCHEMA), queries.URL_RULES
        ).collect()
        == []
    )


def test_query_generalises_rules_to_other_domains(spark, data_dir):
    classified_rows = collect_sorted(queries.url_verdicts(spark, data_dir), "page_id")
    assert (
        len(classified_rows) == spark.read.parquet(f"{data_dir}/pages.parquet").count()
    )

    def mean_p_block(path_prefix: str) -> float:
        probabilities = [
            row["p_block"]
            for row in classified_rows
            if not row["rule"] and row["path"].startswith(path_prefix)
        ]
        return sum(probabilities) / len(probabilities)

    assert mean_p_block("/de/") > mean_p_block("/fr/")
