"""Tests that shard assignment matches recursively splitting oversized buckets on the next hash bit."""

from collections import Counter

import pytest

from heliolake.llm import queries, sharding
from tests.llm.building import corpus, collect_sorted, numbered

HASH_BITS_EXPR = (
    "lpad(bin(shiftrightunsigned(xxhash64(doc_id, text), 1)), 63, '0') AS bits"
)


def reference_shards(
    rows: list[dict], max_bytes: int, prefix: str = ""
) -> dict[str, str]:
    bucket = [row for row in rows if row["bits"].startswith(prefix)]
    bucket_bytes = sum(len((row["text"] or "").encode()) for row in bucket)
    if bucket_bytes <= max_bytes or len({row["bits"] for row in bucket}) == 1:
        return {row["bits"]: f"b{prefix}" for row in bucket}
    return reference_shards(bucket, max_bytes, prefix + "0") | reference_shards(
        bucket, max_bytes, prefix + "1"
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_edge_case_rows_match_reference_sharding(request, session):
    rows = [
        *((doc_id, "é" * (doc_id % 40)) for doc_id in range(1500)),
        *((doc_id, "x" * 900) for doc_id in range(2000, 2300)),
        *((None, f"no id {i}") for i in range(300)),
        *[(7, "repeated")] * 200,
        (8, None),
        (None, None),
        (9, "long" * 500_000),
    ]
    docs_df = corpus(
        request.getfixturevalue(session), rows, "shard depth prefix"
    ).selectExpr("*", HASH_BITS_EXPR)
    sharded_rows = collect_sorted(sharding.assign_shards(docs_df, max_bytes=1000))
    assert len(sharded_rows) == len(rows)
    assert {row["bits"]: row["shard"] for row in sharded_rows} == reference_shards(
        sharded_rows, 1000
    )
    assert max(len(row["shard"]) for row in sharded_rows) > 14

    bytes_by_shard = Counter()
    for row in sharded_rows:
        bytes_by_shard[row["shard"]] += row["n_bytes"]
    assert all(
        row["shard_bytes"] == bytes_by_shard[row["shard"]]
        and row["depth"] == "unrelated"
        for row in sharded_rows
    )
    assert {row["text"][:8] for row in sharded_rows if row["shard_bytes"] > 1000} == {
        "repeated",
        "longlong",
    }


def test_adding_documents_only_splits_existing_shards(spark):
    before, after = (
        collect_sorted(
            sharding.assign_shards(numbered(spark, ["ten bytes."] * count), 500)
        )
        for count in (400, 450)
    )
    shard_pairs = [
        (old["shard"], new["shard"])
        for old, new in zip(before, after[:400], strict=True)
    ]
    assert all(new.startswith(old) for old, new in shard_pairs)
    assert {old == new for old, new in shard_pairs} == {True, False}


def test_writes_one_file_per_shard(spark, tmp_path):
    sharded_df = sharding.assign_shards(numbered(spark, ["ten bytes."] * 200), 500)
    assert collect_sorted(
        sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    ) == collect_sorted(sharded_df)
    partition_dirs = [
        file.parent for file in tmp_path.glob("shards/shard=b*/*.parquet")
    ]
    assert len(partition_dirs) == len(set(partition_dirs)) >= 4


def test_empty_input_produces_no_shards(spark, tmp_path):
    sharded_df = sharding.assign_shards(numbered(spark, []))
    assert sharding.write_shards(sharded_df, str(tmp_path / "shards")).collect() == []


def test_query_assigns_every_document_to_a_shard(spark, data_dir, documents):
    sharded_rows = collect_sorted(queries.document_shards(spark, data_dir))
    assert [row["n_bytes"] for row in sharded_rows] == [
        len(document["text"].encode()) for document in documents
    ]
    assert max(row["shard_bytes"] for row in sharded_rows) <= sharding.DEFAULT_MAX_BYTES
