"""Filter out documents that are not written in any of the corpus's labelled languages.

A word's cost under a language is the negative log-likelihood of its character n-grams. Texts are assigned
to folds by hash and scored with counts from the other folds, so neither a text nor its duplicates leak
into its score. Each language's held-out passages calibrate the per-character cost threshold for clean text.

Passages are scored independently and languages are assigned per word, so mixed-language texts are retained.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, struct, xxhash64

from heliolake.llm.batches import iter_chunks, mix64
from heliolake.llm.frames import (
    broadcast_model,
    column,
    chunked_udf,
    text_of,
    temp_column_name,
)
from heliolake.llm.language import BUCKET_BITS, MAX_ORDER, WordBatch

FOLDS = 4
PASSAGE_LENGTH = 64
# Maximum number of standard deviations by which a passage's cost may exceed the baseline for its length.
MAX_DEVIATIONS = 4.0
# Minimum number of clean passages needed to distinguish a language's words from gibberish.
MIN_CALIBRATION_PASSAGES = 20

_NUM_BUCKETS = 1 << BUCKET_BITS
_BUCKETS_PER_ORDER = _NUM_BUCKETS // MAX_ORDER
# Smoothing mass spread over all n-grams. An unseen n-gram costs 15.7 nats, which fits in a byte once quantised.
_UNSEEN_SHARE = 0.01
_STEPS_PER_NAT = 16
_BINS_PER_NAT = 50
_MIN_SPREAD = 0.5
_MAD_SCALE_FACTOR = 1.4826
_TABLES_PER_TASK = 64


@dataclass(frozen=True)
class HeldOutCosts:
    """Per-language n-gram cost tables, indexed by fold and bucket. Each table takes one megabyte."""

    languages: tuple[str, ...]
    tables: tuple[np.ndarray, ...]


@dataclass(frozen=True)
class FilterModel:
    """N-gram cost tables, plus each language's baseline per-character cost and spread on clean text."""

    costs: HeldOutCosts
    usual: np.ndarray
    spreads: np.ndarray
    well_taught: np.ndarray


class _Passages:
    """Texts split at word boundaries into similar-length passages, with words deduplicated per passage."""

    def __init__(self, held_out: HeldOutCosts, rows: pa.StructArray):
        words = WordBatch(rows.field("text"))
        buckets = _ngram_buckets(words)
        text_lengths = np.diff(words.symbols_by_text)
        text_idx = np.repeat(np.arange(len(rows)), words.per_text)
        text_start = words.symbols_by_text[text_idx]
        text_length = text_lengths[text_idx]
        passage_keys = (
            text_start
            + (words.starts - text_start)
            * np.maximum(1, text_length // PASSAGE_LENGTH)
            // text_length
        )
        is_start = np.diff(passage_keys, prepend=-1) > 0
        passage_idx = np.cumsum(is_start) - 1
        word_hashes = np.add.reduceat(
            mix64(buckets[-1].astype(np.uint64)), words.starts
        )
        unique_idx = np.sort(
            np.unique(word_hashes + passage_idx.astype(np.uint64), return_index=True)[1]
        )

        self.text = text_idx[is_start]
        self.share_of_text = (
            np.diff(words.starts[is_start], append=len(words.symbols))
            / text_length[is_start]
        )
        self.of_word = passage_idx[unique_idx]
        self.word_lengths = np.diff(words.starts, append=len(words.symbols))[unique_idx]
        self.lengths = self.total(self.word_lengths)
        labels = pc.index_in(
            rows.field("lang"), pa.array(held_out.languages, pa.string())
        )
        self.labels = labels.fill_null(-1).to_numpy()[self.text]

        fold_offsets = np.repeat(
            rows.field("fold").to_numpy() * _NUM_BUCKETS, text_lengths
        )
        buckets = [fold_offsets + order_buckets for order_buckets in buckets]
        self.word_costs = np.empty((len(held_out.tables), len(unique_idx)), np.float32)
        for costs, table in zip(self.word_costs, held_out.tables, strict=True):
            quantised_costs = sum(
                table.take(order_buckets).astype(np.uint16) for order_buckets in buckets
            )
            costs[:] = np.add.reduceat(quantised_costs, words.starts, dtype=np.int64)[
                unique_idx
            ]
        self.word_costs /= _STEPS_PER_NAT * MAX_ORDER

    def costs_in(self, languages: np.ndarray) -> np.ndarray:
        """Return each word's cost under its assigned language."""
        return self.word_costs[languages, np.arange(len(languages))]

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values by passage."""
        return np.bincount(self.of_word, word_values)


def fit(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_languages: int = 200,
) -> FilterModel:
    """Fit n-gram costs on the labelled documents and calibrate thresholds on all of their passages.

    Rows are not deduplicated. Most of the text under each label must be in that language. If all of a
    language's texts fall into one fold, nothing can be held out and they are scored in-sample. If no labelled
    text contains a letter, the model is empty. Raises ``ValueError`` if there are more than
    ``max_languages`` labels, because the model is broadcast to every executor.
    """
    labelled_df = docs.where(column(lang_col).isNotNull()).select(
        _row(text_col, lang_col).alias("row")
    )
    if labelled_df.select("row.lang").distinct().count() > max_languages:
        raise ValueError(f"{lang_col} has more than {max_languages} values")

    partial_counts_df = labelled_df.select("row.*").mapInArrow(
        _count_ngrams, "lang string, cell long, n long"
    )
    totals = partial_counts_df.groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    tables = dict(
        sorted(
            totals.groupBy("lang")
            .applyInArrow(_table, "lang string, costs binary")
            .collect()
        )
    )
    costs = HeldOutCosts(
        tuple(tables),
        tuple(np.frombuffer(table, np.uint8) for table in tables.values()),
    )
    if not tables:
        return FilterModel(costs, np.empty(0), np.empty(0), np.empty(0, bool))

    costs_bc = broadcast_model(docs.sparkSession, costs)
    bin_counts_df = labelled_df.mapInArrow(
        lambda batches: _build_cost_histogram(costs_bc.value, batches),
        "label long, length long, bin long, n long",
    )
    histogram = (
        bin_counts_df.groupBy("label", "length", "bin")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    costs_bc.unpersist()
    language_stats = [
        _estimate_baseline_cost(histogram.filter(pc.field("label") == label))
        for label in range(len(tables))
    ]
    baselines, spreads, passage_counts = np.transpose(language_stats)
    return FilterModel(
        costs, baselines, spreads, passage_counts >= MIN_CALIBRATION_PASSAGES
    )


def filter_known_languages(
    docs: DataFrame,
    model: FilterModel,
    text_col: str = "text",
    lang_col: str = "lang",
    min_share: float = 0.25,
) -> DataFrame:
    """Keep documents with at least ``min_share`` of their text in the model's languages.

    Each passage is scored under the row's language label, if any, and with each word assigned its most
    likely well-calibrated language (or any language, if none is well calibrated). If either score is within
    the threshold, the whole passage counts; otherwise only words costing at most one standard deviation
    above the baseline count. Texts with no letters are dropped. An empty model keeps all other texts.
    """
    if not model.costs.languages:
        return docs.where(text_of(text_col).rlike(r"\p{L}"))
    model_bc = broadcast_model(docs.sparkSession, model)
    share_col = temp_column_name()
    share = chunked_udf(
        lambda rows: _known_language_shares(model_bc.value, rows), "double"
    )(_row(text_col, lang_col))
    return (
        docs.select("*", share.alias(share_col))
        .where(col(share_col) >= min_share)
        .drop(share_col)
    )


def _row(text_col: str, lang_col: str) -> Column:
    text = text_of(text_col)
    lang = column(lang_col).cast("string")
    return struct(
        text.alias("text"),
        lang.alias("lang"),
        pmod(xxhash64(text), FOLDS).alias("fold"),
    )


def _ngram_buckets(words: WordBatch) -> list[np.ndarray]:
    """Map each n-gram order to its own bucket range, so long n-grams cannot collide with unseen letters."""
    return [
        order * _BUCKETS_PER_ORDER + buckets // MAX_ORDER
        for order, buckets in enumerate(words.grams())
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while counts:
            (language, fold), totals = counts.popitem()
            nonzero_idx = np.flatnonzero(totals)
            labels = pa.repeat(language, len(nonzero_idx))
            yield pa.record_batch(
                {
                    "lang": labels,
                    "cell": fold * _NUM_BUCKETS + nonzero_idx,
                    "n": totals[nonzero_idx],
                }
            )

    for batch in batches:
        for language, fold in set(
            zip(batch["lang"].to_pylist(), batch["fold"].to_pylist(), strict=True)
        ):
            group_mask = pc.and_(
                pc.equal(batch["lang"], language), pc.equal(batch["fold"], fold)
            )
            for texts in iter_chunks(batch["text"].filter(group_mask)):
                for buckets in _ngram_buckets(WordBatch(texts)):
                    counts[language, fold] += np.bincount(
                        buckets, minlength=_NUM_BUCKETS
                    )
            if len(counts) > _TABLES_PER_TASK:
                yield from flush_counts()
    yield from flush_counts()


def _table(totals: pa.Table) -> pa.Table:
    """Build one language's cost table from out-of-fold n-gram counts."""
    counts = np.zeros((FOLDS, _NUM_BUCKETS), np.int64)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    train_counts = counts.sum(axis=0) - counts
    train_counts = np.where(
        train_counts.any(axis=1, keepdims=True), train_counts, counts
    )
    probabilities = MAX_ORDER * train_counts / train_counts.sum(axis=1, keepdims=True)
    nats = -np.log(
        (1 - _UNSEEN_SHARE) * probabilities + _UNSEEN_SHARE / _BUCKETS_PER_ORDER
    )
    costs = np.rint(_STEPS_PER_NAT * nats).astype(np.uint8)
    return pa.table({"lang": totals["lang"][:1], "costs": [costs.tobytes()]})


def _build_cost_histogram(
    costs: HeldOutCosts, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count passages by language label, length and per-character cost under that language."""
    shape = (
        len(costs.languages),
        PASSAGE_LENGTH + 1,
        256 * _BINS_PER_NAT // _STEPS_PER_NAT,
    )
    histogram = Counter()
    for batch in batches:
        for rows in iter_chunks(batch["row"]):
            passages = _Passages(costs, rows)
            cost = (
                passages.total(passages.costs_in(passages.labels[passages.of_word]))
                / passages.lengths
            )
            key = (
                passages.labels,
                np.minimum(passages.lengths, PASSAGE_LENGTH),
                np.rint(cost * _BINS_PER_NAT),
            )
            histogram.update(
                np.ravel_multi_index(np.array(key, np.int64), shape).tolist()
            )
    if histogram:
        labels, lengths, bins = np.unravel_index(list(histogram), shape)
        yield pa.record_batch(
            {
                "label": labels,
                "length": lengths,
                "bin": bins,
                "n": list(histogram.values()),
            }
        )


def _estimate_baseline_cost(histogram: pa.Table) -> tuple[float, float, float]:
    """Return the baseline per-character cost, its spread, and the clean sample size in full passages.

    Uses the weighted median and median absolute deviation (MAD), dropping high-cost outliers until none remain.
    """
    lengths = histogram["length"].to_numpy()
    costs = histogram["bin"].to_numpy() / _BINS_PER_NAT
    weights = lengths * histogram["n"].to_numpy()
    while True:
        baseline = np.quantile(costs, 0.5, weights=weights, method="inverted_cdf")
        deviations = (costs - baseline) * np.sqrt(lengths)
        mad = np.quantile(abs(deviations), 0.5, weights=weights, method="inverted_cdf")
        spread = max(_MAD_SCALE_FACTOR * mad, _MIN_SPREAD)
        is_inlier = deviations <= MAX_DEVIATIONS * spread
        if is_inlier.all():
            return baseline, spread, weights.sum() / PASSAGE_LENGTH
        lengths = lengths[is_inlier]
        costs = costs[is_inlier]
        weights = weights[is_inlier]


def _known_language_shares(model: FilterModel, rows: pa.StructArray) -> pa.Array:
    """Return the fraction of each text in accepted passages or low-cost words, or null if it has no letters."""
    passages = _Passages(model.costs, rows)
    candidates = np.flatnonzero(model.well_taught | ~model.well_taught.any())
    best_langs = candidates[passages.word_costs[candidates].argmin(axis=0)]
    labels = passages.labels[passages.of_word]
    # A low-resource language may model its own words worse than a related, well-calibrated language does.
    is_accepted = _passages_fit_model(
        model, passages, best_langs
    ) | _passages_fit_model(model, passages, np.where(labels < 0, best_langs, labels))
    lengths = passages.word_lengths
    thresholds = (
        lengths * model.usual[best_langs] + np.sqrt(lengths) * model.spreads[best_langs]
    )
    low_cost_share = (
        passages.total(lengths * (passages.costs_in(best_langs) <= thresholds))
        / passages.lengths
    )
    shares = np.bincount(
        passages.text,
        np.where(is_accepted, 1, low_cost_share) * passages.share_of_text,
        len(rows),
    )
    return pa.array(
        shares, pa.float64(), mask=np.bincount(passages.text, minlength=len(rows)) == 0
    )


def _passages_fit_model(
    model: FilterModel, passages: _Passages, languages: np.ndarray
) -> np.ndarray:
    """Check each passage's cost under the given per-word languages. Shorter passages get a wider tolerance."""
    lengths = passages.word_lengths
    variance = (
        passages.total(lengths * model.spreads[languages] ** 2) / passages.lengths
    )
    tolerance = MAX_DEVIATIONS * np.sqrt(
        variance / np.minimum(passages.lengths, PASSAGE_LENGTH)
    )
    excess = passages.costs_in(languages) - lengths * model.usual[languages]
    # Cap each word's excess, so names, addresses and keys only fail a passage if they make up about half of it.
    capped_excess = np.minimum(excess, 2 * lengths * tolerance[passages.of_word])
    return passages.total(capped_excess) <= tolerance * passages.lengths
