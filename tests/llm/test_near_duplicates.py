"""Test that the similarity join matches the clusters and link counts of a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from heliolake.llm import jaccard, near_duplicates, queries
from heliolake.llm.components import connected_components
from heliolake.llm.lsh_forest import LshForest
from heliolake.llm.shingles import shingle_sets
from heliolake.session import checkpoint_to_storage, create_small_dataframe
from tests.llm.building import corpus, collect_sorted, numbered, generate_text, words


def shingles(text: str | None) -> set[tuple]:
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))} - {()}


def reference_clusters(rows: list[tuple]) -> Counter:
    sets = [shingles(text) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    link_counts = Counter()
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(sets[a]), len(sets[b])))
        if (
            min_size
            and 5 * min_size >= 4 * max_size
            and 9 * len(sets[a] & sets[b]) >= 4 * (min_size + max_size)
        ):
            link_counts.update((a, b))
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    doc_ids = [doc_id for doc_id, _ in rows]
    cluster_ids = [
        min({doc_ids[member] for member in members} - {None}, default=None)
        for members in clusters
    ]
    return Counter(
        (doc_ids[index], cluster_ids[index], link_counts[index])
        for index in range(len(rows))
    )


def apply_random_edits(original: list[str], num_edits: int, rng: random.Random) -> str:
    edited = list(original)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = f"typo{rng.randrange(10**9)}"
    return " ".join(edited)


@pytest.fixture(scope="module")
def awkward_rows() -> list[tuple]:
    rng = random.Random(7)
    chain_words = words(900, "drift")
    shared_prefix = generate_text(80, "passage")
    long_doc_words = words(60_000, "long")
    texts = [
        *(
            apply_random_edits(words(200, "crowd"), rng.randint(1, 5), rng)
            for _ in range(150)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 800, 8)),
        *(f"{shared_prefix} {generate_text(count, count)}" for count in range(1, 60)),
        *[generate_text(50, "copied")] * 40,
        *(generate_text(60, seed) for seed in range(40)),
        *(apply_random_edits(long_doc_words, 100, rng) for _ in range(2)),
        "a b c d e f g h",
        "a b c d e f g h i",
        "a b c d e f g h i j k",
        "Two words",
        "two, WORDS!",
        "two",
        None,
        None,
        "",
        "?!",
        "?!",
    ]
    rng.shuffle(texts)
    duplicate_row = (1000, generate_text(30, "twice"))
    duplicate_id_rows = [
        (1001, generate_text(30, "one")),
        (1001, generate_text(30, "other")),
    ]
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        (None, duplicate_row[1]),
        (None, generate_text(30, "unnamed")),
    ]


def test_small_blocks_without_broadcasts_match_brute_force(strained, awkward_rows):
    docs = corpus(strained, awkward_rows, "class_id n_links digest labels row_key")
    joined = near_duplicates.similarity_join(docs, block_sets=16)
    assert Counter(map(tuple, joined.collect())) == reference_clusters(awkward_rows)


def test_deduplication_keeps_one_row_per_cluster(spark, awkward_rows):
    docs = corpus(spark, awkward_rows, "row_key first")
    deduplicated_df = near_duplicates.deduplicate_by_similarity(docs)
    representative_ids = {
        doc_id
        for doc_id, cluster_id, _ in reference_clusters(awkward_rows)
        if doc_id == cluster_id
    }
    assert deduplicated_df.columns == docs.columns
    assert Counter(row["doc_id"] for row in collect_sorted(deduplicated_df)) == Counter(
        [*representative_ids, 1001]
    )


def test_similar_documents_query_matches_brute_force(spark, data_dir, documents):
    actual = Counter(map(tuple, queries.similar_documents(spark, data_dir).collect()))
    assert actual == reference_clusters(
        [(document["doc_id"], document["text"]) for document in documents]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates.similarity_join(numbered(spark, [])).collect() == []


def test_shingles_do_not_cross_document_boundaries():
    texts = ["a b c", "d e f g h i", "", "A, b: c", "x " * 20]
    sets = shingle_sets(pa.array(texts), 5).to_pylist()
    assert list(map(len, sets)) == [1, 2, 0, 1, 1]
    assert sets[0] == sets[3]


def test_only_sets_in_large_buckets_probe_shorter_prefixes(spark):
    def make_labels(*digits: int) -> list[int]:
        return [int.from_bytes(bytes(digits))]

    large_bucket_labels = [
        make_labels(1, 1, 1, 1, fifth, 1, last)
        for fifth in (1, 2)
        for last in range(40)
    ]
    small_bucket_labels = [
        make_labels(2, 2, 2, 2, fifth, 2, last) for fifth in (1, 2) for last in range(2)
    ]
    sets = create_small_dataframe(
        spark,
        list(enumerate(large_bucket_labels + small_bucket_labels)),
        "set_id long, labels array<long>",
    )
    heads = dict(
        LshForest().meetings(sets).groupBy("set_id").agg(F.min("head")).collect()
    )
    assert [heads[set_id] for set_id in range(84)] == [0] * 80 + [80, 80, 82, 82]


def test_counts_links_in_large_cluster_without_pairwise_comparison(spark):
    size = 20_000
    cluster_df = spark.range(size).selectExpr(
        "id AS set_id",
        "0L AS group",
        "1L AS copies",
        "array_append(sequence(-60L, -1L), id) AS shingles",
    )
    links = jaccard.verify_candidates(
        checkpoint_to_storage(cluster_df),
        cluster_df.selectExpr("set_id", "0L AS head"),
        0.8,
    )
    assert links.groupBy("links", "linked_to").count().collect() == [
        (size - 1, 0, size)
    ]


def test_connected_components_on_long_path(spark):
    path = random.Random(3).sample(range(10, 70), 60)
    edges = create_small_dataframe(
        spark, [*zip(path, path[1:]), (1, 2), (2, 1), (5, 5)], "a long, b long"
    )
    assert dict(connected_components(edges).collect()) == {2: 1} | dict.fromkeys(
        range(11, 70), 10
    )


def test_connected_components_size_estimate_stays_bounded_across_iterations(spark):
    roots = connected_components(spark.range(16).selectExpr("id", "id + 1"))
    assert dict(roots.collect()) == dict.fromkeys(range(1, 17), 0)
    assert roots._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**20


@pytest.mark.parametrize(
    "settings", [{"threshold": 0}, {"recall": 1}, {"trees": 2}, {"trees": 500}]
)
def test_rejects_invalid_lsh_settings(settings):
    with pytest.raises(ValueError):
        LshForest(**settings)
