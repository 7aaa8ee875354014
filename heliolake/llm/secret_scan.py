"""Credential detection and redaction using three fixed regex patterns and randomness tests.

Every long run of key characters is scored by the tests in ``randomness``. Generated keys pass, while
most words and identifiers fail, but shorter strings are more likely to pass by chance. The p-value
cutoff is therefore fitted over the whole corpus, per encoding and length band, to keep the estimated
false discovery rate (FDR) below a target. No test can distinguish keys from short identifiers that change
case or character class every two or three characters, such as ``RowIdV2ZipListJobByBox``.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    inline_outer,
    struct,
    xxhash64,
)

from heliolake.llm.frames import column, chunked_udf, text_of, append_struct_fields
from heliolake.llm.randomness import assess

KINDS = ("assign", "access", "hex", "random")
MIN_LENGTH = 20
# Candidate p-value cutoffs. Non-random strings almost never reach the highest one.
CUTOFFS = (1e-4, 1e-3, 3e-3, 1e-2, 3e-2, 1e-1)

Cutoffs = Mapping[tuple[str, int], float]


class Span(NamedTuple):
    """The location of a secret in a text, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


_KEYWORDS = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_PATTERN = rf"""({_KEYWORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# (kind, pattern, capture group containing the secret, minimum secret length)
_PATTERNS = (
    ("assign", re.compile(_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]{24,}"), 0, 24),
)
_KEY_CHARS_PATTERN = re.compile(f"[A-Za-z0-9+/_-]{{{MIN_LENGTH},}}")
_ALPHANUMERIC_PATTERN = re.compile(f"[A-Za-z0-9]{{{MIN_LENGTH},}}")


def fit_cutoffs(
    docs: DataFrame, text_col: str = "text", false_discovery_rate: float = 0.05
) -> Cutoffs:
    """Fit the minimum p-value for a secret, for each encoding and length band in the corpus.

    Candidate strings are deduplicated before counting. Only a histogram is collected to the driver.
    """
    score_udf = chunked_udf(
        _score_candidates,
        "array<struct<token: string, encoding: string, band: int, p: double>>",
    )
    candidates = docs.select(inline_outer(score_udf(text_of(text_col)))).where(
        col("p") >= CUTOFFS[0]
    )
    deduplicated = candidates.select(
        xxhash64("token"), "encoding", "band", "p"
    ).distinct()
    histogram = deduplicated.groupBy("encoding", "band").agg(
        *(count_if(col("p") >= p) for p in CUTOFFS)
    )
    return {
        (encoding, band): select_fdr_cutoff(pass_counts, false_discovery_rate)
        for encoding, band, *pass_counts in histogram.collect()
    }


def find_secrets(
    docs: DataFrame,
    cutoffs: Cutoffs,
    text_col: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``: the (kind, start, end) spans in each full text, sorted by start, then KINDS order.

    ``assign`` is the value after a keyword such as ``password``, ``access`` is a cloud access key and ``hex``
    is a long hexadecimal string. Kinds may overlap. ``random`` is a string that passes the randomness tests
    and is not contained in another span; missing ``cutoffs`` entries default to the lowest cutoff. Null and
    empty texts have no secrets. With ``whole_matches``, ``assign`` spans start at the keyword, not the value.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_per_text = [
            _find_secret_spans(text, cutoffs, whole_matches) if text else []
            for text in _prefilter_texts(texts)
        ]
        return pa.array(
            spans_per_text,
            pa.list_(pa.struct({"kind": "string", "start": "int32", "end": "int32"})),
        )

    spans = chunked_udf(
        scan_batch, "array<struct<kind: string, start: int, end: int>>"
    )(text_of(text_col))
    return append_struct_fields(docs, struct(spans.alias("secrets")))


def redact(
    docs: DataFrame, cutoffs: Cutoffs, text_col: str = "text", mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret with ``mask``, merging overlaps. Nulls and texts without secrets are unchanged."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        masked = [
            text and _mask_spans(text, _find_secret_spans(text, cutoffs), mask)
            for text in _prefilter_texts(texts)
        ]
        return pa.array(masked, pa.string())

    redacted_text = chunked_udf(redact_batch, "string")(text_of(text_col))
    return docs.withColumn(text_col, coalesce(redacted_text, column(text_col)))


def length_band(length: int) -> int:
    """Return the lower bound of the band containing ``length``: 20-23, 24-31, 32-47, 48-63, and so on."""
    shift = length.bit_length() - 2
    return max(MIN_LENGTH, length >> shift << shift)


def select_fdr_cutoff(pass_counts: Sequence[int], max_fdr: float) -> float:
    """Return the lowest of CUTOFFS that satisfies ``max_fdr``, given how many strings pass each cutoff.

    Random strings have uniform p-values, so the count above the highest cutoff estimates their total
    (Storey's estimator). Any other string that passes a cutoff is a false discovery.
    """
    n_random = (pass_counts[-1] + 1) / (1 - CUTOFFS[-1])
    cutoff_counts = zip(CUTOFFS, pass_counts, strict=True)
    return next(
        cutoff
        for cutoff, count in cutoff_counts
        if n_random * (1 - cutoff) >= (1 - max_fdr) * count
    )


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Replace texts that cannot match any pattern with None, so most texts skip the slower scan."""
    candidate_mask = pc.match_substring_regex(
        texts, f"(?i:{_KEYWORDS})|{_KEY_CHARS_PATTERN.pattern}"
    )
    return [
        texts[i].as_py() if is_candidate else None
        for i, is_candidate in enumerate(candidate_mask.to_pylist())
    ]


def _iter_candidates(text: str) -> Iterator[re.Match]:
    """Yield each key-character run, then its long alphanumeric parts, as paths and names can embed keys."""
    for match in _KEY_CHARS_PATTERN.finditer(text):
        yield match
        if not match[0].isalnum():
            yield from _ALPHANUMERIC_PATTERN.finditer(text, *match.span())


def _score_candidates(texts: pa.Array) -> pa.Array:
    def score_token(token: str) -> tuple[str, str, int, float]:
        encoding, p_value = assess(token)
        return token, encoding, length_band(len(token)), p_value

    scores = [
        [score_token(match[0]) for match in _iter_candidates(text or "")]
        for text in _prefilter_texts(texts)
    ]
    fields = {"token": "string", "encoding": "string", "band": "int32", "p": "float64"}
    return pa.array(scores, pa.list_(pa.struct(fields)))


def _find_secret_spans(
    text: str, cutoffs: Cutoffs, whole_matches: bool = False
) -> list[Span]:
    spans = [
        Span(kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in _PATTERNS
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    for match in _iter_candidates(text):
        encoding, p_value = assess(match[0])
        if p_value >= cutoffs.get((encoding, length_band(len(match[0]))), CUTOFFS[0]):
            spans.append(Span("random", *match.span()))

    filtered_spans, max_end = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.kind != "random" or span.end > max_end:
            filtered_spans.append(span)
            max_end = max(max_end, span.end)
    return filtered_spans


def _mask_spans(text: str, spans: Sequence[Span], mask: str) -> str | None:
    parts, offset = [], 0
    for span in spans:
        if span.start >= offset:
            parts += text[offset : span.start], mask
        offset = max(offset, span.end)
    return "".join(parts) + text[offset:] if spans else None
