"""Turn raw documents into training tokens: filter by language, deduplicate, decontaminate, redact and tokenize.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and processes the
full output of the previous stage. Every stage except the last preserves the input columns.
Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR TARGET
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from heliolake.llm import (
    bpe,
    decontamination,
    language,
    language_filter,
    near_duplicates,
    secret_scan,
)
from heliolake.llm.frames import prepare_corpus, text_of, temp_column_name
from heliolake.llm.queries import read_corpus_table
from heliolake.session import build_session, new_run_path
from heliolake.sources.tables import table_path

logger = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language labelled in ``lang``.

    Each text's language mixture is identified first. The model only ranks the languages it was trained on,
    so a text must also pass a filter fitted on the other texts, whether or not its own ``lang`` is null.
    Without labelled training data, the language check is skipped and every text with a letter is kept.
    """
    docs = prepare_corpus(docs)
    model = language.fit(docs)
    if not model.languages:
        logger.warning(
            "no document has both a lang and a letter, so languages are not checked"
        )
        return docs.where(text_of("text").rlike(r"\p{L}"))
    identified_df = language.filter_by_language_confidence(docs, model)
    return language_filter.filter_known_languages(
        identified_df, language_filter.fit(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest doc_id, per group of exact or near duplicates. Texts without words are kept."""
    return near_duplicates.deduplicate_by_similarity(prepare_corpus(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    benchmark = decontamination.Benchmark(read_corpus_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(prepare_corpus(docs), benchmark)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for changed texts. All rows and nulls are preserved."""
    docs = prepare_corpus(docs)
    original_text_col = temp_column_name()
    redacted_df = secret_scan.redact(
        docs.withColumn(original_text_col, col("text")), secret_scan.fit_cutoffs(docs)
    )
    n_chars = when(col("text") != col(original_text_col), length("text")).otherwise(
        col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(original_text_col)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as BPE token ids and flag whether it round-trips. Null texts produce no tokens."""
    return bpe.round_trip(prepare_corpus(docs), bpe.Vocabulary.load()).select(
        "doc_id",
        "lang",
        "source",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (col("decoded") == text_of("text").cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage writes a new Parquet table that the next one reads."""
    target = target or new_run_path(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(table_path(target, name))
        docs = spark.read.schema(result_df.schema).parquet(table_path(target, name))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="a new folder for the table of each stage")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir, args.target)


if __name__ == "__main__":
    main()
