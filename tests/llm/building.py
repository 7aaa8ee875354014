"""Helpers for building small test corpora from synthetic words."""

import random

from pyspark.sql import DataFrame, SparkSession

from heliolake.session import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "th er on an re he in ed nd ha".split(),
    "bb": "sch ung keit ü ä pf tz ein ver ach".split(),
    "cc": "ción ñ os as ado rr ll ue ía mi".split(),
}


def words(count: int, seed: object, lang: str = "aa") -> list[str]:
    rng = random.Random(f"{seed} {lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5))) for _ in range(count)
    ]


def generate_text(word_count: int, seed: object, lang: str = "aa") -> str:
    return " ".join(words(word_count, seed, lang))


def corpus(
    spark: SparkSession, rows: list[tuple], extra_columns: str = ""
) -> DataFrame:
    """Create a (doc_id, text) DataFrame, plus a dummy column per space-separated name in ``extra_columns``."""
    extra_exprs = (f"'unrelated' AS `{name}`" for name in extra_columns.split())
    return create_small_dataframe(spark, rows, "doc_id long, text string").selectExpr(
        "*", *extra_exprs
    )


def numbered(
    spark: SparkSession, texts: list[str | None], extra_columns: str = ""
) -> DataFrame:
    return corpus(spark, list(enumerate(texts)), extra_columns)


def collect_sorted(df: DataFrame, sort_column: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(sort_column).to_pylist()
