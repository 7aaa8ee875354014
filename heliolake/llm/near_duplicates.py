"""Detect near-duplicate documents with a self-join on the Jaccard similarity of their word shingles.

Documents with identical shingle sets are first collapsed into one row, regardless of the duplicate count.
``lsh_forest`` generates candidates among the distinct sets, ``jaccard`` verifies them exactly, and the
connected components of the similarity graph form the clusters. Only candidate texts are re-shingled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    monotonically_increasing_id,
)

from heliolake.llm import jaccard
from heliolake.llm.components import connected_components
from heliolake.llm.frames import (
    column,
    filter_by_keys,
    materialize_lookup,
    row_key,
    stored,
    text_of,
    temp_column_name,
    append_struct_fields,
)
from heliolake.llm.lsh_forest import LshForest
from heliolake.sizing import prefilter_by_keys


def similarity_join(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_sets: int = jaccard.DEFAULT_BLOCK_SETS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` and ``n_links``.

    Two rows are linked if their similarity is at least the forest's threshold, including duplicate texts
    and duplicate rows. ``class_id`` is the smallest non-null id in the row's connected component.
    A text shorter than one shingle is linked only to texts with the same words. Null texts and texts with no
    words have no links. Other columns are ignored. ``block_sets`` affects only how the work is partitioned.
    """
    clusters_df = _cluster_documents(docs, forest, id_col, text_col, block_sets)
    return clusters_df.select(
        "doc_id", col("first.doc_id").alias("class_id"), "n_links"
    )


def deduplicate_by_similarity(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``similarity_join`` cluster, with its columns unchanged.

    Null ids sort last. Ties between rows with the same id and text are broken arbitrarily.
    """
    clusters_df = _cluster_documents(
        docs, forest, id_col, text_col, jaccard.DEFAULT_BLOCK_SETS
    ).where("n_links > 0")
    key_counts_df = clusters_df.groupBy(
        "row_key", expr("row_key = first.row_key AS stays")
    ).count()
    key_counts_df = stored(key_counts_df.where("NOT stays OR count > 1"))
    key = row_key(id_col, text_col)
    unique_df = filter_by_keys(
        docs, key, materialize_lookup(key_counts_df.select("row_key")), "left_anti"
    )
    duplicate_keys_df = key_counts_df.where("stays").select("row_key")
    if duplicate_keys_df.isEmpty():
        return unique_df
    key_col = temp_column_name()
    duplicates_df = filter_by_keys(
        docs, key, materialize_lookup(duplicate_keys_df), "left_semi"
    ).select("*", key.alias(key_col))
    return unique_df.union(duplicates_df.dropDuplicates([key_col]).drop(key_col))


def _cluster_documents(
    docs: DataFrame, forest: LshForest, id_col: str, text_col: str, block_sets: int
) -> DataFrame:
    """Return each row's doc_id, row_key and n_links, plus its cluster's canonical doc_id and row_key in ``first``."""
    texts_df = docs.select(
        column(id_col).alias("doc_id"),
        row_key(id_col, text_col).alias("row_key"),
        text_of(text_col).alias("text"),
    )
    sketches_df = stored(
        append_struct_fields(texts_df, forest.sketch(col("text"))).drop("text")
    )
    sort_key = expr("struct(doc_id IS NULL AS unnamed, doc_id, row_key)")
    sets_df = (
        sketches_df.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            count("*").alias("copies"),
            F.min(sort_key).alias("first"),
            first("labels").alias("labels"),
        )
    )
    # Materialise the generated ids before they are read, so a task retry cannot change them.
    sets_df = stored(sets_df.withColumn("set_id", monotonically_increasing_id()))

    collisions_df = stored(forest.meetings(sets_df).distinct())
    candidates_df = stored(
        _build_candidate_sets(texts_df, sets_df, collisions_df, forest)
    )
    links_df = stored(
        jaccard.verify_candidates(
            candidates_df, collisions_df, forest.threshold, block_sets
        )
    )
    return sketches_df.join(
        materialize_lookup(_cluster_linked_sets(sets_df, links_df)), "digest", "left"
    ).select(
        "doc_id",
        "row_key",
        coalesce("first", sort_key).alias("first"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _build_candidate_sets(
    texts_df: DataFrame, sets_df: DataFrame, collisions_df: DataFrame, forest: LshForest
) -> DataFrame:
    """Return the sets with an LSH collision, recomputing each set's shingles from one of its texts."""
    groups_df = collisions_df.groupBy("set_id").agg(F.min("head").alias("group"))
    lookup_df = materialize_lookup(
        sets_df.join(groups_df, "set_id").select(
            "first.row_key", "set_id", "group", "copies"
        )
    )
    # Deduplicate on the join key, so the candidate texts are shuffled only once.
    matched_df = (
        prefilter_by_keys(texts_df, lookup_df, ["row_key"])
        .join(lookup_df, "row_key")
        .dropDuplicates(["row_key"])
    )
    return matched_df.select(
        "set_id", "group", "copies", forest.shingles(col("text")).alias("shingles")
    )


def _cluster_linked_sets(sets_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return the digest, n_links and the cluster's canonical row for each set with duplicates or links."""
    roots_df = connected_components(links_df.select("set_id", "linked_to")).toDF(
        "set_id", "root"
    )
    degrees_df = links_df.groupBy("set_id").agg(F.sum("links").alias("links"))
    linked_df = (
        sets_df.join(degrees_df, "set_id", "left")
        .join(roots_df, "set_id", "left")
        .selectExpr(
            "digest",
            "first",
            "coalesce(root, set_id) AS root",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    linked_df = stored(linked_df.where("n_links > 0"))
    canonical_df = materialize_lookup(
        linked_df.groupBy("root").agg(F.min("first").alias("first"))
    )
    return linked_df.drop("first").join(canonical_df, "root").drop("root")
