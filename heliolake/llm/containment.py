"""Find passages mostly contained in a document, using a prefix-filtered set similarity join in pure Spark SQL.

Containment is the largest fraction of a passage's distinct shingles found in any passage-length sliding
window of the document, so phrases scattered across a long document do not inflate the score.

A window containing ``needed`` of a passage's ``size`` shingles must contain at least one of any
``size - needed + 1`` of them. Only that prefix, rarest first, is joined to the corpus. A length filter then
drops documents that are too short, and a positional filter drops matches too far from the prefix shingles.
A sweep line over the remaining matches computes the exact overlap of each window. Based on Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr

from heliolake.llm.frames import materialize_lookup, stored

# Prevents floating-point error in a product such as 0.55 * 100 from rounding up to an extra shingle.
_ROUNDING_TOLERANCE = 1e-9


def find_contained_passages(
    passages: DataFrame,
    postings: DataFrame,
    frequencies: DataFrame,
    min_containment: float,
) -> DataFrame:
    """Return ``row_key``, ``passage``, ``containment`` and the ``start`` of the earliest top-scoring window.

    ``passages`` contains each passage's distinct shingles: passage, shingle and ``span`` (the window length
    in positions). ``postings`` lists all their occurrences in the corpus: row_key, shingle, position and the
    document's ``n_shingles``. ``frequencies`` contains the ``count`` of each shingle that occurs.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be in (0, 1]")
    ranked_shingles = stored(
        _rank_shingles_by_frequency(passages, frequencies, min_containment)
    )
    candidates = stored(_find_candidates(ranked_shingles, postings))
    candidate_shingles = candidates.join(
        materialize_lookup(ranked_shingles.drop("rank")), "passage"
    )
    matches = (
        postings.join(
            materialize_lookup(candidates.select("row_key").distinct()),
            "row_key",
            "left_semi",
        )
        .join(candidate_shingles.hint("merge"), ["row_key", "shingle"])
        .where("position > first_hit - span AND position < last_hit + span")
        .select("row_key", "passage", "span", "size", "needed", "shingle", "position")
    )
    windows = _count_shared_shingles(matches.distinct()).where("shared >= needed")
    return windows.groupBy("row_key", "passage").agg(
        expr("max(shared / size) AS containment"),
        expr("min_by(start, struct(-shared, start)) AS start"),
    )


def _rank_shingles_by_frequency(
    passages: DataFrame, frequencies: DataFrame, min_containment: float
) -> DataFrame:
    ranked_shingles = passages.join(frequencies, "shingle", "left").selectExpr(
        *passages.columns,
        "row_number() OVER (PARTITION BY passage ORDER BY count NULLS FIRST, shingle) AS rank",
        "count(*) OVER (PARTITION BY passage) AS size",
    )
    return ranked_shingles.withColumn(
        "needed", ceil(col("size") * min_containment - _ROUNDING_TOLERANCE)
    )


def _find_candidates(ranked_shingles: DataFrame, postings: DataFrame) -> DataFrame:
    """Return document-passage pairs passing the prefix and length filters, with first and last hit positions."""
    prefixes = ranked_shingles.where("rank <= size - needed + 1").select(
        "passage", "shingle", "needed"
    )
    hits = postings.join(materialize_lookup(prefixes), "shingle").where(
        "n_shingles >= needed"
    )
    return hits.groupBy("row_key", "passage").agg(
        F.min("position").alias("first_hit"), F.max("position").alias("last_hit")
    )


def _count_shared_shingles(matches: DataFrame) -> DataFrame:
    """Count the distinct ``shared`` shingles at each window ``start`` where the count can change.

    A match only counts toward windows that contain it but not the previous match of the same shingle.
    The sweep is partitioned by document and passage, which bounds the partition size.
    """
    prev_position = "lag(position, 1, -1) OVER (PARTITION BY row_key, passage, shingle ORDER BY position)"
    intervals = matches.selectExpr(
        "*", f"greatest({prev_position}, position - span) + 1 AS enters"
    )
    sweep_events = intervals.selectExpr(
        "*", "stack(2, enters, 1, position + 1, -1) AS (start, step)"
    )
    return sweep_events.selectExpr(
        "*", "sum(step) OVER (PARTITION BY row_key, passage ORDER BY start) AS shared"
    )
