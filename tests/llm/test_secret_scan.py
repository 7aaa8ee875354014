"""Tests for pattern-based and randomness-based secret detection. All credentials are fake."""

import random
import re
import string
from hashlib import sha256

import numpy as np
import pytest

from heliolake.llm import queries, randomness, secret_scan
from tests.llm.building import corpus, collect_sorted, numbered, generate_text

ACCESS_KEY = "AKIA" + "MADEUP0" * 3
HEX_TOKEN = "00ff" * 6
API_KEY = "q7RzK2mXw9TbV4nHs1LdY8cF"
ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = (
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
)


def scan_texts(
    spark, texts: list[str | None], cutoffs: secret_scan.Cutoffs
) -> list[list[tuple[str, str]]]:
    rows = collect_sorted(
        secret_scan.find_secrets(numbered(spark, texts, "secrets"), cutoffs)
    )
    return [
        [(s["kind"], row["text"][s["start"] : s["end"]]) for s in row["secrets"]]
        for row in rows
    ]


def random_tokens(alphabet: str, length: int, count: int) -> list[str]:
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def test_detects_secrets_and_handles_edge_cases(spark):
    cases = {
        None: [],
        "": [],
        "😀 é 'API_key' : 'abc.def' passwd=short": [("assign", "abc.def")],
        "token=token=abcdef": [("assign", "token=abcdef")],
        "token=token: abcdef": [],
        "ſecret=abcdef": [],
        f"{ACCESS_KEY} {ACCESS_KEY[:19]}": [("access", ACCESS_KEY)],
        f'secret = "{HEX_TOKEN}" {HEX_TOKEN[1:]}': [
            ("assign", HEX_TOKEN),
            ("hex", HEX_TOKEN),
        ],
        f"see {API_KEY}, or password: {API_KEY}": [
            ("random", API_KEY),
            ("assign", API_KEY),
        ],
        f"/some/rather/long/path/of/plain/lower/case/words/{API_KEY}/and/more/of/them": [
            ("random", API_KEY)
        ],
        "Donaudampfschifffahrtsgesellschaft SUPERCALIFRAGILISTICEXPIALIDOCIOUS "
        + "-" * 40: [],
        f"{generate_text(200_000, 1)} {API_KEY} {'z' * 200_000}": [("random", API_KEY)],
    }
    assert scan_texts(spark, list(cases), {}) == list(cases.values())


@pytest.mark.parametrize("encoding", randomness.ENCODINGS)
def test_p_values_of_random_keys_are_approximately_uniform(encoding):
    keys = random_tokens("".join(randomness.ENCODINGS[encoding]), 48, 1500)
    encodings, p_values = map(np.array, zip(*map(randomness.assess, keys), strict=True))
    assert (encodings == encoding).mean() > 0.75
    assert (p_values < 0.5).mean() == pytest.approx(0.5, abs=0.08)
    assert (p_values < secret_scan.CUTOFFS[0]).mean() < 0.005


def test_statistical_tests_detect_non_random_sequences():
    uniform_probs = [1 / 16] * 16
    binary_probs = [0.5, 0.5]
    assert (
        randomness.uniformity_p_value([0, 9] * 16, uniform_probs)
        < 1e-9
        < randomness.uniformity_p_value(range(16), uniform_probs)
    )
    assert (
        max(
            randomness.runs_p_value([0, 1] * 20, binary_probs),
            randomness.runs_p_value([0] * 20 + [1] * 20, binary_probs),
        )
        < 1e-6
    )
    assert randomness.serial_correlation_p_value(range(62), 62) < 1e-9
    assert randomness.assess(string.ascii_letters + string.digits)[1] < 1e-9


@pytest.mark.parametrize(
    "statistic, degrees", [(3.841459, 1), (5.991465, 2), (24.99579, 15), (82.52873, 63)]
)
def test_chi_squared_matches_published_critical_values(statistic, degrees):
    assert randomness.chi_squared_tail(statistic, degrees) == pytest.approx(
        0.05, abs=1e-6
    )


def test_cutoffs_increase_only_for_lengths_dominated_by_identifiers(spark):
    rng = random.Random(2)
    parts = "Get Set User Name Record List Buffer Key Utf8 Int64 Max Row Reader Query Window".split()
    identifiers = ["".join(rng.sample(parts, 9))[:22] for _ in range(3000)]
    short_keys, long_keys = (
        random_tokens(string.ascii_letters + string.digits, length, 300)
        for length in (22, 64)
    )
    cutoffs = secret_scan.fit_cutoffs(
        numbered(
            spark,
            [*identifiers, *short_keys, *long_keys, *[identifiers[0]] * 500, None],
        )
    )
    assert cutoffs["base62", 20] > cutoffs["base62", 64] == secret_scan.CUTOFFS[0]

    texts = [" ".join(tokens) for tokens in (identifiers, short_keys, long_keys)]
    false_positives, short_detections, long_detections = map(
        len, scan_texts(spark, texts, cutoffs)
    )
    assert false_positives < len(scan_texts(spark, texts, {})[0]) / 5
    assert short_detections > 0.85 * 300 and long_detections > 0.99 * 300


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    text_with_secrets = f"é token={HEX_TOKEN}.x and {API_KEY}!"
    docs_df = corpus(
        spark,
        [
            (0, None),
            (1, ""),
            (2, "clean"),
            (3, text_with_secrets),
            (3, text_with_secrets),
            (None, ACCESS_KEY),
        ],
    )
    texts = [row["text"] for row in collect_sorted(secret_scan.redact(docs_df, {}))]
    assert texts == [
        None,
        "",
        "clean",
        *["é token=[SECRET] and [SECRET]!"] * 2,
        "[SECRET]",
    ]


def test_empty_input_returns_no_rows(spark):
    assert secret_scan.fit_cutoffs(numbered(spark, [])) == {}
    assert scan_texts(spark, [], {}) == []


def test_query_assignment_spans_start_at_keyword(spark, tmp_path):
    texts = [
        f'😀 Secret = "{HEX_TOKEN}" passwd=short',
        f"my_api_key:{ACCESS_KEY}",
        None,
    ]
    numbered(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_sorted(queries.document_secrets(spark, str(tmp_path)))
    expected_spans = ["assign:2:36,hex:12:36", "assign:3:36,access:11:36", ""]
    assert [row["spans"] for row in rows] == expected_spans
    assert [row["base_sha256"] for row in rows] == [
        sha256(spans.encode()).hexdigest() for spans in expected_spans
    ]
    assert [(r["n_assign"], r["n_access"], r["n_hex"]) for r in rows] == [
        (1, 0, 1),
        (1, 1, 0),
        (0, 0, 0),
    ]


def test_query_matches_regex_reference_and_ignores_prose(spark, data_dir, documents):
    rows = collect_sorted(queries.document_secrets(spark, data_dir))
    for row, document in zip(rows, documents, strict=True):
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern, min_length) in enumerate(PATTERNS)
            for match in re.finditer(pattern, document["text"])
            if len(match[1]) >= min_length
        )
        expected_spans = ",".join(text for *_, text in spans)
        assert (row["spans"], row["base_sha256"]) == (
            expected_spans,
            sha256(expected_spans.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == expected_spans.count(kind) for kind in secret_scan.KINDS
        )
    assert any(row["spans"] for row in rows)
