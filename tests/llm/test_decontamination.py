"""Test that prefix filtering finds the same n-gram matches and contained items as a brute-force scan."""

import random
import re

import pytest

from heliolake.llm import queries, queries_sql
from heliolake.llm.decontamination import (
    WORD_PATTERN,
    Benchmark,
    drop_contaminated,
    find_overlap,
)
from heliolake.session import create_small_dataframe
from tests.comparing import assert_same_rows, run_in_duckdb
from tests.llm.building import corpus, collect_sorted, numbered, generate_text, words

ITEM_SCHEMA = "item_id long, text string"
TEN_WORDS = "one two three four five six seven eight nine ten"


def split(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def make_ngrams(sequence: list, size: int) -> list[tuple]:
    return [tuple(sequence[i : i + size]) for i in range(len(sequence) - size + 1)]


def find_contained_items(
    text: str | None, items: list[tuple], shingle_words: int, least: float
) -> list[dict]:
    matches = set()
    for item_id, item_words in (
        (item_id, split(item_text)) for item_id, item_text in items
    ):
        if item_words and item_id is not None:
            item_shingles, doc_shingles = (
                make_ngrams(tokens, min(shingle_words, len(item_words)))
                for tokens in (item_words, split(text))
            )
            item_set = set(item_shingles)
            overlaps = [
                len(item_set.intersection(doc_shingles[i : i + len(item_shingles)]))
                for i in range(len(doc_shingles) + 1)
            ]
            if max(overlaps) / len(item_set) >= least:
                matches.add(
                    (
                        str(item_id),
                        overlaps.index(max(overlaps)),
                        max(overlaps) / len(item_set),
                    )
                )
    return [
        dict(zip(("item_id", "start", "containment"), match, strict=True))
        for match in sorted(matches)
    ]


def reference_contamination(
    doc_id: int | None,
    text: str | None,
    items: list[tuple],
    shingle_words: int = 5,
    least: float = 0.8,
) -> dict:
    doc_words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split(item_text)) for item_id, item_text in items
    ):
        size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for start in (
            i for i in range(len(doc_words)) if tuple(doc_words[i : i + size]) in ngrams
        ):
            hit_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    return {
        "doc_id": doc_id,
        "n_words": len(doc_words),
        "hit_words": sorted(hit_positions),
        "item_ids": sorted(map(str, matched_ids - {None})),
        "contained": find_contained_items(text, items, shingle_words, least),
    }


@pytest.fixture(scope="module")
def awkward() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(5)

    def generate_repetitive_text(count: int) -> str:
        return " ".join(rng.choices("xy", k=count))

    items = [
        (2, f"{TEN_WORDS} eleven"),
        (10, TEN_WORDS),
        (10, TEN_WORDS),
        (3, "Été chaud"),
        (4, "lonely"),
        (None, "no id here"),
        (5, None),
        (6, "?!"),
        *((20 + count, generate_repetitive_text(count)) for count in (3, 7, 9, 14, 30)),
    ]
    texts = [
        None,
        "",
        TEN_WORDS.upper().replace(" ", ",\n"),
        TEN_WORDS[4:],
        f"{TEN_WORDS[4:]} ELEVEN",
        "été chaud",
        "Été CHAUD",
        "a lonely word, no id here",
        " ".join(reversed(TEN_WORDS.split())),
        f"{generate_text(40_000, 1)} {TEN_WORDS}",
        *(generate_repetitive_text(count) for count in range(1, 40)),
    ]
    return [
        *enumerate(texts),
        (100, TEN_WORDS),
        (100, TEN_WORDS),
        (100, "clean"),
        (None, "lonely"),
    ], items


@pytest.mark.parametrize(
    "session, tuning",
    [("spark", {}), ("strained", {"shingle_words": 2, "filter_slots": 1})],
)
def test_edge_case_rows_match_brute_force(request, awkward, session, tuning):
    spark, (rows, items) = request.getfixturevalue(session), awkward
    benchmark = Benchmark(create_small_dataframe(spark, items, ITEM_SCHEMA), **tuning)
    actual = collect_sorted(
        find_overlap(corpus(spark, rows, "words n_words window row_key"), benchmark)
    )
    expected = (
        reference_contamination(*row, items, benchmark.shingle_words) for row in rows
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_containment_detects_edited_copies_but_not_scattered_phrases(spark):
    item_words = words(60, "item")
    edited = " ".join(
        "changed" if i % 10 == 9 else word for i, word in enumerate(item_words)
    )
    scattered = f" {generate_text(80, 1)} ".join(
        " ".join(shingle) for shingle in make_ngrams(item_words, 5)
    )
    texts = [f"{generate_text(7, 2)} {edited} {generate_text(30, 3)}", scattered, None]
    items = [(1, " ".join(item_words))]
    docs = numbered(spark, texts)
    benchmark = Benchmark(create_small_dataframe(spark, items, ITEM_SCHEMA))

    actual = collect_sorted(find_overlap(docs, benchmark, min_containment=0.4))
    assert actual == [
        reference_contamination(*row, items, least=0.4) for row in enumerate(texts)
    ]
    assert [(row["hit_words"], len(row["contained"])) for row in actual] == [
        ([], 1),
        ([], 0),
        ([], 0),
    ]
    assert actual[0]["contained"][0]["containment"] == 30 / 56
    clean_df = drop_contaminated(docs, benchmark, min_containment=0.4)
    assert [row["doc_id"] for row in collect_sorted(clean_df)] == [1, 2]


def test_drops_only_contaminated_rows(spark, awkward):
    rows, items = awkward
    clean_df = drop_contaminated(
        corpus(spark, rows, "row_key"),
        Benchmark(create_small_dataframe(spark, items, ITEM_SCHEMA)),
    )
    expected = [
        (*row, "unrelated")
        for row in rows
        if not reference_contamination(*row, items)["hit_words"]
    ]
    assert [tuple(row.values()) for row in collect_sorted(clean_df)] == expected


def test_empty_tables(spark):
    empty_benchmark, benchmark = (
        Benchmark(create_small_dataframe(spark, items, ITEM_SCHEMA))
        for items in ([], [(1, TEN_WORDS)])
    )
    assert collect_sorted(
        find_overlap(numbered(spark, [TEN_WORDS]), empty_benchmark)
    ) == [reference_contamination(0, TEN_WORDS, [])]
    assert find_overlap(numbered(spark, []), benchmark).collect() == []


def test_benchmark_overlap_query_matches_duckdb(spark, data_dir):
    expected = run_in_duckdb(queries_sql.BENCHMARK_OVERLAP, data_dir)
    assert any(expected["contaminated"].to_pylist()) and any(
        expected["n_contained"].to_pylist()
    )
    assert_same_rows(queries.benchmark_overlap(spark, data_dir), expected)
