"""Detect benchmark contamination in a corpus using prefix-filtered set joins in pure Spark SQL.

A single scan collects the corpus postings of the benchmark's shingles, which also gives their frequencies.
Two checks use these postings.

*Exact window matching.* A window is a run of consecutive words of an item, or the whole item if that is
shorter. A document contains a window only if it has all of the window's shingles, so the prefix filter needs
only the rarest one. Joining on that shingle alone keeps common phrases from producing candidates.
Candidates are pruned by length and position, then verified by an exact comparison of the words.

*Fuzzy whole-item matching.* ``containment`` joins on a longer prefix and measures the fraction of an item's
shingles found in a document span of the same length as the item, which also detects edited copies.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    inline,
    lit,
    regexp_extract_all,
    split,
    xxhash64,
)

from heliolake.llm.containment import find_contained_passages
from heliolake.llm.frames import (
    ascii_lower,
    column,
    filter_by_keys,
    materialize_lookup,
    row_key,
    stored,
    text_of,
)
from heliolake.session import checkpoint_to_storage

# Matches a word in ASCII-lowercased text: ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items to exclude from a corpus, and the settings used to match them.

    An item without words has no windows, and one shorter than a shingle counts as a single shingle. Rows
    that share an id are versions of one item. Items with a null id are matched but not listed in results.
    ``filter_slots`` caps the size of the broadcast Bloom filter and never affects results. One slot is
    enough for ten benchmark words.
    """

    items: DataFrame
    id_col: str = "item_id"
    text_col: str = "text"
    window_words: int = 10
    shingle_words: int = 5
    filter_slots: int = 1 << 20

    def __post_init__(self):
        if not 0 < self.shingle_words <= self.window_words or self.filter_slots < 1:
            raise ValueError(
                "shingle_words must be from 1 to window_words, and filter_slots positive"
            )

    def passages(self) -> DataFrame:
        """Return each ``item_id`` with its ``words`` and their hash, ``passage``."""
        item_id = column(self.id_col).cast("string").alias("item_id")
        tokenized = self.items.select(
            item_id, _split_words(text_of(self.text_col))
        ).where("size(words) > 0")
        return tokenized.withColumn("passage", xxhash64("words"))

    def windows(self) -> DataFrame:
        """Return each item's distinct windows as space-separated words."""
        starts = f"explode(sequence(1, greatest(1, size(words) - {self.window_words - 1}))) AS first"
        window = f"array_join(slice(words, first, {self.window_words}), ' ') AS window"
        return (
            self.passages()
            .selectExpr("*", starts)
            .selectExpr("item_id", window)
            .distinct()
        )


def find_overlap(
    docs: DataFrame,
    benchmark: Benchmark,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_containment: float = 0.8,
) -> DataFrame:
    """Report the overlap between each document's full text and the benchmark.

    Returns ``doc_id``; ``n_words``; ``hit_words``, the sorted zero-based positions of the words covered by
    a matching window; ``item_ids``, the items with a matching window, sorted as strings; and
    ``contained``, the sorted (item_id, start, containment) of the items that reach ``min_containment``,
    each at its earliest best-scoring position. A null text has no words. The result has one row per input
    row, and other input columns are ignored.
    """
    search = _OverlapSearch(docs, benchmark, id_col, text_col)
    hit_words = "array_distinct(flatten(collect_list(sequence(start, start + length - 1)))) AS hit_words"
    window_hits = (
        search.occurrences()
        .distinct()
        .groupBy("row_key", "window")
        .agg(expr(hit_words))
    )
    hits = (
        window_hits.join(search.windows, "window")
        .groupBy("row_key")
        .agg(
            expr(
                "sort_array(array_distinct(flatten(collect_set(hit_words)))) AS hit_words"
            ),
            expr("sort_array(collect_set(item_id)) AS item_ids"),
        )
    )
    item_lookup = materialize_lookup(
        benchmark.passages().select("passage", "item_id").dropna().distinct()
    )
    contained_items = (
        search.contained(min_containment)
        .join(item_lookup, "passage")
        .groupBy("row_key")
        .agg(
            expr(
                "sort_array(collect_set(struct(item_id, start, containment))) AS contained"
            )
        )
    )
    array_exprs = (
        f"coalesce({name}, array()) AS {name}"
        for name in ("hit_words", "item_ids", "contained")
    )
    joined = search.documents.join(hits, "row_key", "left").join(
        contained_items, "row_key", "left"
    )
    return joined.selectExpr("doc_id", "n_words", *array_exprs)


def drop_contaminated(
    docs: DataFrame,
    benchmark: Benchmark,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_containment: float | None = None,
) -> DataFrame:
    """Drop rows containing a benchmark window. Other rows, including null and empty texts, are unchanged.

    If ``min_containment`` is set, also drop rows containing at least that fraction of an item. A long item
    with every tenth word changed has no intact window, but retains about half of its shingles.
    """
    search = _OverlapSearch(docs, benchmark, id_col, text_col)
    contaminated = search.occurrences().select("row_key")
    if min_containment is not None:
        contaminated = contaminated.union(
            search.contained(min_containment).select("row_key")
        )
    return filter_by_keys(
        docs,
        row_key(id_col, text_col),
        materialize_lookup(contaminated.distinct()),
        "left_anti",
    )


class _OverlapSearch:
    """An inverted index of a benchmark's shingles in a corpus, with rows identified by ``row_key``."""

    def __init__(
        self, docs: DataFrame, benchmark: Benchmark, id_col: str, text_col: str
    ):
        self._benchmark = benchmark
        self._width = benchmark.shingle_words
        self._texts = docs.select(
            column(id_col).alias("doc_id"),
            row_key(id_col, text_col).alias("row_key"),
            text_of(text_col).alias("text"),
        )
        self.windows = materialize_lookup(benchmark.windows())
        self._shingles = checkpoint_to_storage(
            _window_shingles(self.windows, self._width)
        )
        scanned = checkpoint_to_storage(
            _scan_postings(
                self._texts, self._shingles, self._width, benchmark.filter_slots
            )
        )
        self.documents = scanned.where("shingle IS NULL").select(
            "doc_id", "row_key", "n_words"
        )
        self._postings = scanned.where("shingle IS NOT NULL")
        self._frequencies = stored(self._postings.groupBy("shingle").count())

    def occurrences(self) -> DataFrame:
        """Return the ``row_key``, ``window``, ``start`` and ``length`` of every exact window match."""
        matches = self._postings.join(
            materialize_lookup(
                _select_rarest_shingles(self._shingles, self._frequencies)
            ),
            "shingle",
        )
        in_bounds = matches.where(
            "length <= n_words AND position - offset BETWEEN 0 AND n_words - length"
        )
        candidates = checkpoint_to_storage(
            in_bounds.groupBy("row_key").agg(
                expr(
                    "collect_set(struct(window, position - offset AS start, length)) AS candidates"
                )
            )
        )
        candidate_docs = self._texts.join(
            materialize_lookup(candidates.select("row_key")), "row_key", "left_semi"
        )
        return (
            candidate_docs.join(candidates.hint("merge"), "row_key")
            .select("row_key", "candidates", _split_words(col("text")))
            .select("row_key", "words", inline("candidates"))
            .where("array_join(slice(words, start + 1, length), ' ') = window")
            .drop("words")
        )

    def contained(self, min_containment: float) -> DataFrame:
        """Return the (row_key, passage) matches reaching ``min_containment``; see ``find_contained_passages``."""
        passages = _explode_shingles(self._benchmark.passages(), self._width)
        passages = passages.selectExpr(
            "passage", "shingle", f"{_count_shingles('length', self._width)} AS span"
        )
        postings = self._postings.withColumn(
            "n_shingles", expr(_count_shingles("n_words", self._width))
        )
        return find_contained_passages(
            passages.distinct(), postings, self._frequencies, min_containment
        )


def _split_words(text: Column) -> Column:
    """Tokenize text into a ``words`` column, using a generator so downstream filters do not tokenize again."""
    return explode(
        array(regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0))
    ).alias("words")


def _hash_shingle(start: str, width: int) -> str:
    """Return SQL that hashes up to ``width`` words beginning at ``start``."""
    return f"xxhash64({', '.join(f'get(words, {start} + {offset})' for offset in range(width))})"


def _count_shingles(n_words: str, width: int) -> str:
    """Return SQL for the number of shingles in a text of ``n_words`` words."""
    return f"greatest(1, {n_words} - {width - 1})"


def _explode_shingles(tokenized: DataFrame, width: int) -> DataFrame:
    """Return one row per ``shingle`` and ``offset``, replacing ``words`` with the word count, ``length``."""
    exploded = tokenized.selectExpr(
        "*",
        f"explode(sequence(0, {_count_shingles('size(words)', width)} - 1)) AS offset",
    )
    hashed = exploded.selectExpr(
        "*", "size(words) AS length", f"{_hash_shingle('offset', width)} AS shingle"
    )
    return hashed.drop("words")


def _window_shingles(windows: DataFrame, width: int) -> DataFrame:
    return _explode_shingles(
        windows.select("window").distinct().withColumn("words", split("window", " ")),
        width,
    )


def _scan_postings(
    texts: DataFrame, shingles: DataFrame, width: int, num_slots: int
) -> DataFrame:
    """Find the positions of the benchmark's shingles without shuffling the corpus.

    A Bloom filter with 64-bit slots represents any number of shingles. Its few false positives are dropped
    by the later prefix join. Each document also gets one row with a null shingle that carries its n_words.
    """
    short_lengths = (
        shingles.where(f"length < {width}").select("length").distinct().collect()
    )
    widths = sorted([width, *(row.length for row in short_lengths)])
    hashes = ", ".join(
        f"if(position + {n} <= size(words), {_hash_shingle('position', n)}, NULL)"
        for n in widths
    )
    slot = f"pmod(shingle, {num_slots}) AS slot"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    bloom_filter = shingles.groupBy(expr(slot)).agg(expr(f"bit_or({bitmask}) AS bits"))
    return (
        texts.select("doc_id", "row_key", _split_words(col("text")))
        .selectExpr("*", "explode(sequence(-1, size(words) - 1)) AS position")
        .selectExpr(
            "*", f"explode(if(position < 0, array(NULL), array({hashes}))) AS shingle"
        )
        .selectExpr(
            "doc_id",
            "row_key",
            "bigint(size(words)) AS n_words",
            "position",
            "shingle",
            slot,
        )
        .join(broadcast(bloom_filter), "slot", "left")
        .where(f"position < 0 OR (bits | {bitmask}) = bits")
        .drop("slot", "bits")
    )


def _select_rarest_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return each window's rarest shingle, skipping windows that cannot match because a shingle never occurs."""
    with_counts = shingles.join(frequencies, "shingle", "left")
    rarest_expr = (
        "min(struct(coalesce(count, 0) AS frequency, shingle, offset)) AS rarest"
    )
    rarest = (
        with_counts.groupBy("window", "length")
        .agg(expr(rarest_expr))
        .where("rarest.frequency > 0")
    )
    return rarest.select("window", "length", "rarest.shingle", "rarest.offset")
