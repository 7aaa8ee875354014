"""Predefined corpus queries over a directory of tables. Each query takes (spark, data_dir)."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, size

from heliolake.llm import (
    bpe,
    decontamination,
    language,
    near_duplicates,
    neighbours,
    pii,
    secret_scan,
    sharding,
    token_counts,
    url_filter,
)
from heliolake.llm.frames import prepare_corpus
from heliolake.session import new_run_path
from heliolake.sources.tables import table_path

logger = logging.getLogger(__name__)

URL_RULES = {
    "org/": url_filter.ALLOW,
    "example.org/es/": url_filter.BLOCK,
    "example.org/en/1": url_filter.BLOCK,
    "com/fr/": url_filter.ALLOW,
    "com/de/": url_filter.BLOCK,
}
PSEUDONYM_KEY_SETTING = "spark.heliolake.pseudonymSecret"
EXAMPLE_PSEUDONYM_KEY = "a public example that protects nothing"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table and prepare it for the corpus operators, even if it is a single small file."""
    return prepare_corpus(spark.read.parquet(table_path(data_dir, name)))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents with similarity >= 0.8."""
    return near_duplicates.similarity_join(
        read_corpus_table(spark, data_dir, "documents")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the languages of every document, with a third of the documents held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.selectExpr(
        "doc_id", "text", "lang", "crc32(cast(doc_id AS string)) % 3 <=> 1 AS held_out"
    )
    predictions = language.identify_languages(
        docs, language.fit(docs.where("NOT held_out"))
    )
    mixture_sql = "array_join(transform(languages, l -> format_string('%s:%.3f', l.lang, l.share)), ',')"
    return predictions.selectExpr(
        "doc_id", "held_out", "lang_pred", "score", f"{mixture_sql} AS mixture"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words covered by benchmark 10-grams and the items with containment >= 80%."""
    benchmark = decontamination.Benchmark(
        read_corpus_table(spark, data_dir, "benchmark")
    )
    overlap = decontamination.find_overlap(
        read_corpus_table(spark, data_dir, "documents"), benchmark
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "cast(size(hit_words) AS long) AS n_hit",
        "cast(size(item_ids) AS long) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
        "cast(size(array_distinct(contained.item_id)) AS long) AS n_contained",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model trained on rule-labelled URLs."""
    return url_filter.classify_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES
    ).drop("url")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, excluding itself, of each embedding whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.where("vec_id % 20 = 0"), k=20
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and of the decoded bytes."""
    encoded = bpe.round_trip(
        read_corpus_table(spark, data_dir, "documents"), bpe.Vocabulary.load()
    )
    return encoded.selectExpr(
        "doc_id",
        "cast(size(ids) AS long) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spans in each document that match a credential pattern or pass the randomness tests."""
    docs = read_corpus_table(spark, data_dir, "documents")
    *pattern_kinds, random_kind = secret_scan.KINDS

    def count_kind_sql(kind: str) -> str:
        return (
            f"cast(size(filter(secrets, s -> s.kind = '{kind}')) AS long) AS n_{kind}"
        )

    def format_spans_sql(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pattern_spans_sql = format_spans_sql(
        f"filter(secrets, s -> s.kind != '{random_kind}')"
    )
    return secret_scan.find_secrets(
        docs, secret_scan.fit_cutoffs(docs), whole_matches=True
    ).selectExpr(
        "doc_id",
        *map(count_kind_sql, pattern_kinds),
        f"sha2({pattern_spans_sql}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
        count_kind_sql(random_kind),
    )


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and attribute them to its sentences by largest overlap."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return token_counts.count_by_section(docs, bpe.Vocabulary.load()).selectExpr(
        "doc_id",
        "n_tokens",
        "n_crossing",
        "n_unassigned",
        "sections.start AS sentence_starts",
        "sections.end AS sentence_ends",
        "sections.n_tokens AS sentence_tokens",
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the documents as shards of at most 16 MiB of text and read back their shard assignments."""
    sharded_docs = sharding.assign_shards(
        read_corpus_table(spark, data_dir, "documents")
    )
    written_docs = sharding.write_shards(
        sharded_docs, output_path or new_run_path(spark, "shards")
    )
    return written_docs.select("doc_id", "shard", "n_bytes", "shard_bytes")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms, using the key from the session config."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, EXAMPLE_PSEUDONYM_KEY)
    if key == EXAMPLE_PSEUDONYM_KEY:
        logger.warning(
            "%s is not set, so anyone can reverse the pseudonyms", PSEUDONYM_KEY_SETTING
        )
    pseudonymised = pii.pseudonymise(
        read_corpus_table(spark, data_dir, "documents"), key
    )
    kinds = array_join("pseudonyms.kind", ",").alias("kinds")
    return pseudonymised.select(
        "doc_id", "text", size("pseudonyms").cast("long").alias("n_pii"), kinds
    )
