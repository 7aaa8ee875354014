"""Tests that each token in a document is assigned to at most one section."""

import random

import pytest

from heliolake.llm import queries, token_counts
from heliolake.session import create_small_dataframe
from tests.llm.building import corpus, collect_sorted, numbered, generate_text

SPAN_SCHEMA = (
    "doc_id long, text string, spans array<struct<name: string, start: int, end: int>>"
)


def reference_token_counts(
    encoding, text: str, spans: list[tuple], rule: str
) -> tuple[list[int], int, int]:
    byte_to_char_index = [
        index for index, character in enumerate(text) for _ in character.encode()
    ]
    counts = [0] * len(spans)
    n_crossing = 0
    n_unassigned = 0
    offset = 0
    for token in encoding.decode_tokens_bytes(encoding.encode_ordinary(text)):
        char_indices = set(byte_to_char_index[offset : offset + len(token)])
        offset += len(token)
        overlaps = {
            i: overlap
            for i, (_, *bounds) in enumerate(spans)
            if (overlap := char_indices & set(range(*bounds)))
        }
        score_overlap = {
            "largest": len,
            "first": lambda overlap: -min(overlap),
            "last": max,
        }[rule]
        if overlaps:
            counts[max(overlaps, key=lambda i: score_overlap(overlaps[i]))] += 1
        n_crossing += len(overlaps) > 1
        n_unassigned += not overlaps
    return counts, n_crossing, n_unassigned


def get_section_token_counts(row: dict) -> list[int]:
    return [section["n_tokens"] for section in row["sections"]]


@pytest.mark.parametrize("rule", ["largest", "first", "last"])
def test_random_spans_match_brute_force_reference(
    spark, vocabulary, library_encoding, rule
):
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            "".join(
                rng.choices(
                    [" information", "日本", "😀", " the", ".\n", "é"],
                    k=rng.randint(0, 9),
                )
            ),
            [
                ("part", rng.randint(-3, 30), rng.randint(0, 60))
                for _ in range(rng.randint(0, 5))
            ],
        )
        for doc_id in range(300)
    ]
    counts_df = token_counts.count_by_span(
        create_small_dataframe(spark, rows, SPAN_SCHEMA), vocabulary, "spans", rule=rule
    )
    for row, (_, text, spans) in zip(collect_sorted(counts_df), rows, strict=True):
        actual = get_section_token_counts(row), row["n_crossing"], row["n_unassigned"]
        assert actual == reference_token_counts(library_encoding, text, spans, rule)


@pytest.mark.parametrize(
    "rule, expected", [("largest", [1, 2]), ("first", [2, 1]), ("last", [1, 2])]
)
def test_token_spanning_two_fields_is_counted_once(spark, vocabulary, rule, expected):
    fields_df = spark.sql(
        "SELECT 'some in' AS prompt, 'formation here' AS answer, NULL AS note"
    )
    counts_df = token_counts.count_by_field(
        fields_df, vocabulary, fields_df.columns, separator="", rule=rule
    )
    [row] = collect_sorted(counts_df.drop("note"), "prompt")
    assert [section["name"] for section in row["sections"]] == fields_df.columns
    assert (row["n_tokens"], row["n_crossing"], get_section_token_counts(row)) == (
        3,
        1,
        [*expected, 0],
    )


def test_null_spans_get_no_tokens(spark, vocabulary):
    rows = [
        (0, "a b", None),
        (1, "a b", [None, ("x", None, 3), ("y", 0, None), (None, 0, 1)]),
    ]
    docs_df = create_small_dataframe(spark, rows, SPAN_SCHEMA)
    first, second = collect_sorted(
        token_counts.count_by_span(docs_df, vocabulary, "spans")
    )
    assert (get_section_token_counts(first), first["n_unassigned"]) == ([], 2)
    assert (get_section_token_counts(second), second["n_unassigned"]) == (
        [0, 0, 0, 1],
        1,
    )


def test_handles_null_empty_duplicate_and_long_documents(spark, vocabulary):
    long_text = (generate_text(9, 0) + ".\n") * 20_000
    rows = [
        (0, None),
        (1, ""),
        (2, "... Yes. No"),
        (2, "... Yes. No"),
        (None, long_text),
    ]
    counts_df = token_counts.count_by_section(
        corpus(spark, rows, "n_tokens sections"), vocabulary
    )
    null_row, empty_row, short_row, duplicate_row, long_row = collect_sorted(counts_df)
    assert (
        (null_row["n_tokens"], null_row["sections"])
        == (empty_row["n_tokens"], empty_row["sections"])
        == (0, [])
    )
    assert short_row == duplicate_row
    assert (
        get_section_token_counts(short_row),
        short_row["n_crossing"],
        short_row["n_unassigned"],
    ) == ([2, 1], 1, 1)
    assert (len(long_row["sections"]), sum(get_section_token_counts(long_row))) == (
        20_000,
        long_row["n_tokens"],
    )


def test_empty_input_returns_no_rows_and_unknown_rule_raises(spark, vocabulary):
    assert (
        token_counts.count_by_section(
            numbered(spark, []), vocabulary, token_counts.LINE_PATTERN
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="rule"):
        token_counts.count_by_section(numbered(spark, []), vocabulary, rule="nearest")


def test_query_accounts_for_every_token(spark, data_dir, documents, library_encoding):
    rows = collect_sorted(queries.sentence_token_counts(spark, data_dir))
    for row, document in zip(rows, documents, strict=True):
        expected_total = len(library_encoding.encode_ordinary(document["text"]))
        assert (
            row["n_tokens"]
            == sum(row["sentence_tokens"]) + row["n_unassigned"]
            == expected_total
        )
    assert sum(row["n_crossing"] for row in rows) > 0
