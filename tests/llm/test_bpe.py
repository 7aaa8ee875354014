"""Test that byte-pair encoding matches tiktoken's token IDs and that decoding restores the text."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heliolake.llm import bpe, queries
from heliolake.llm.batches import CHUNK_BYTES, TextBuffer, iter_chunks
from heliolake.llm.perfect_hash import PerfectHash
from heliolake.session import create_small_dataframe
from tests.llm.building import corpus, collect_sorted, numbered

EDGE_CASE_STRATEGY = st.lists(
    st.sampled_from([*"'''  \n\t\xa0\x1cstmdrevlSé1٣.!😀", "re", "ll", "<|endoftext|>"])
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  they'll\n\n'd ",
    "日本語 😀\x00",
    "a" * 30_000,
    "word " * 300_000,
]


@settings(max_examples=500, deadline=None)
@given(st.lists(EDGE_CASE_STRATEGY.map("".join) | st.text(), max_size=5))
def test_encoding_matches_tiktoken_for_arbitrary_text(
    vocabulary, library_encoding, texts
):
    ids = vocabulary.encode(TextBuffer(pa.array(texts, pa.string())))
    assert ids.to_pylist() == [library_encoding.encode_ordinary(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("count", [1, 2, 3, 1000])
def test_perfect_hash_is_minimal_and_collision_free(count):
    keys = pa.array([b"key%d" % i for i in range(count)], pa.large_binary())
    table = PerfectHash(keys, np.arange(count))
    assert sorted(table.slots(keys)) == list(table.get(keys)) == list(range(count))
    assert set(table.get(pa.array([b"", b"key", b"key0\x00"], pa.large_binary()))) == {
        -1
    }


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    ranks = {b"a": 0, b"b": 1, b"aa": 3, b"ab": 2}
    assert bpe.merge_bytes(b"aaa", ranks) == [3, 0]
    assert bpe.merge_bytes(b"aab", ranks) == [0, 2]


def test_exact_token_match_needs_no_intermediate_merges():
    vocabulary = bpe.Vocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"abc": 300}
    )
    assert vocabulary.encode(TextBuffer(pa.array(["abc", "abcd"]))).to_pylist() == [
        [300],
        list(b"abcd"),
    ]
    assert vocabulary.decode(pa.array([[300], [299]])).to_pylist() == [b"abc", None]


def test_rejects_incomplete_vocabulary():
    with pytest.raises(ValueError, match="256"):
        bpe.Vocabulary({b"a": 0})


def test_chunks_respect_size_limit_and_preserve_rows():
    texts = pa.array(["x" * 300_000] * 9 + ["y" * 3 * CHUNK_BYTES, None])
    assert pa.concat_arrays(iter_chunks(texts)) == texts
    assert all(
        len(chunk) == 1 or chunk.nbytes <= CHUNK_BYTES for chunk in iter_chunks(texts)
    )


def test_edge_case_rows_round_trip(spark, vocabulary, library_encoding):
    docs = corpus(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, "x")],
        "ids decoded a.b",
    )
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert result.columns == ["doc_id", "text", "a.b", "ids", "decoded"]
    rows = collect_sorted(result)
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    for row in rows:
        assert row["ids"] == library_encoding.encode_ordinary(row["text"] or "")
        assert row["decoded"].decode() == (row["text"] or "")


def test_invalid_utf8_becomes_replacement_character(spark, vocabulary):
    malformed_df = spark.sql("SELECT cast(X'61FF62' AS string) AS text")
    assert (
        bpe.round_trip(malformed_df, vocabulary).select("decoded").first()[0]
        == b"a\xef\xbf\xbdb"
    )


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = list(enumerate([[64], [64, -1], [99_999], [None], None]))
    decoded = bpe.decode(
        create_small_dataframe(spark, rows, "doc_id long, ids array<int>"), vocabulary
    )
    assert [row["decoded"] for row in collect_sorted(decoded)] == [
        b"a",
        None,
        None,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.round_trip(numbered(spark, []), vocabulary).collect() == []


def test_token_digests_query_matches_tiktoken(
    spark, data_dir, documents, library_encoding
):
    for row, document in zip(
        collect_sorted(queries.token_digests(spark, data_dir)), documents, strict=True
    ):
        ids = library_encoding.encode_ordinary(document["text"])
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == sha256(document["text"].encode()).hexdigest()
