"""Language identification that treats every document as a mixture of languages.

Each word is drawn from one language, and its likelihood under a language comes from its character
n-grams. Expectation-maximisation (EM) estimates the share of each language in a document. A language
is added to the document's set only if it raises the log-likelihood by more than a penalty.
Based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents".
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, xxhash64

from heliolake.llm.batches import (
    LETTER,
    TextBuffer,
    sizes_to_bounds,
    iter_chunks,
    struct_array,
)
from heliolake.llm.frames import (
    broadcast_model,
    column,
    filter_by_keys,
    materialize_lookup,
    chunked_udf,
    text_of,
    temp_column_name,
    append_struct_fields,
)

UNDETERMINED = "und"
MAX_ORDER = 4
BUCKET_BITS = 18
EM_STEPS = 12
DEFAULT_PENALTY = 2.0

_NUM_BUCKETS = 1 << BUCKET_BITS
# Interpolation weight of the pooled distribution. Smoothing keeps unseen n-grams from favouring any language.
_SMOOTHING_WEIGHT = 1e-3
_UNSEEN_PROBABILITY = 1e-11
# Maximum log-likelihood penalty, in nats, that a single word can contribute against a language.
_MAX_WORD_EVIDENCE = 16.0
_MIN_SHARE = 1e-9
_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


class WordBatch:
    """A batch of texts tokenized into lowercase runs of letters, each terminated by the symbol 0."""

    def __init__(self, strings: pa.Array):
        texts = TextBuffer(
            pc.binary_join_element_wise(
                pc.utf8_lower(strings).cast(pa.string()), "", " "
            )
        )
        is_letter = texts.kinds == LETTER
        symbol_indices = np.flatnonzero(is_letter | np.roll(is_letter, 1))
        self.symbols = (texts.characters * is_letter).take(symbol_indices)
        self.symbols_by_text = np.searchsorted(symbol_indices, texts.character_bounds)
        self.starts = np.flatnonzero(np.roll(self.symbols, 1) == 0)
        self.per_text = np.diff(np.searchsorted(self.starts, self.symbols_by_text))

    def grams(self) -> Iterator[np.ndarray]:
        """Yield, per order, the hash bucket of the n-gram ending at each symbol. N-grams never span words."""
        in_word = self.symbols != 0
        hashes = np.zeros_like(self.symbols)
        for order in range(MAX_ORDER):
            hashes = (
                np.roll(hashes * in_word, 1) + self.symbols + (order << 24)
            ) * np.uint32(0x9E3779B1)
            yield hashes >> (32 - BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram statistics, using one megabyte per language regardless of training corpus size."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    seen: np.ndarray


def fit(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_languages: int = 200,
) -> LanguageModel:
    """Fit a model to the n-gram counts of all documents with a language label.

    Rows are not deduplicated. If no labelled text contains a letter, the model has no languages. More than
    ``max_languages`` distinct labels raise ``ValueError``, because the model is broadcast to every executor.
    """
    labelled = docs.select(
        column(lang_col).cast("string").alias("lang"), text_of(text_col).alias("text")
    )
    labelled = labelled.where("lang IS NOT NULL")
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"{lang_col} has more than {max_languages} values")

    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket long, n long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(pc.unique(totals["lang"]).to_pylist())
    counts = np.zeros((_NUM_BUCKETS, len(languages)), np.float32)
    lang_indices = pc.index_in(totals["lang"], pa.array(languages, pa.string()))
    counts[totals["bucket"].to_numpy(), lang_indices.to_numpy()] = totals[
        "n"
    ].to_numpy()

    lang_probs = counts / counts.sum(axis=0, dtype=np.float64).astype(np.float32)
    pooled_probs = lang_probs.sum(axis=1, keepdims=True) / max(1, len(languages))
    smoothed = (
        (1 - _SMOOTHING_WEIGHT) * lang_probs
        + _SMOOTHING_WEIGHT * pooled_probs
        + _UNSEEN_PROBABILITY
    )
    log_priors = np.log([doc_counts[language] for language in languages])
    # All n-gram orders cover the same letters, so their log-likelihoods are averaged rather than summed.
    return LanguageModel(
        tuple(languages),
        log_priors,
        np.log(smoothed) / MAX_ORDER,
        pooled_probs[:, 0] > 0,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Add language prediction columns based on each document's full text.

    ``languages`` lists the detected languages with their shares of the words, largest first, with ties
    broken by name. ``lang_pred`` is the top language. ``score``, from 0 to 1, is the product of its share,
    the probability that no unselected language should replace it, and the fraction of the text's
    highest-order n-grams seen in training. Each additional language costs ``penalty`` * log(text length)
    nats. If the text has no letters or the model has no languages, the result is ``und`` with score 0.
    """
    return append_struct_fields(
        docs, _prediction_column(docs, model, text_col, penalty)
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score: float = 0.25,
) -> DataFrame:
    """Drop the documents that are ``und`` or score below ``min_score``.

    The score is mostly relative to the model's languages. Use ``language_filter`` to detect text outside them.
    """
    temp_col = temp_column_name()
    scored = docs.select(
        "*", _prediction_column(docs, model, text_col, DEFAULT_PENALTY).alias(temp_col)
    )
    return scored.where(
        f"size({temp_col}.languages) > 0 AND {temp_col}.score >= {min_score}"
    ).drop(temp_col)


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_confidence: float = 0.25,
) -> DataFrame:
    """Drop the documents that ``identify_languages`` labels ``und`` or predicts below ``min_confidence``.

    Confidence is the score divided by the primary language's share, so multilingual text is not penalised.
    Texts are scored eagerly and only the hashes of rejected texts are materialized, so a downstream filter
    does not need a second Python worker per task.
    """
    scored = identify_languages(docs.select(text_of(text_col).alias("text")), model)
    is_confident = col("score") >= min_confidence * get("languages", 0)["share"]
    rejected = (
        scored.where(~is_confident.eqNullSafe(True))
        .select(xxhash64("text").alias("hash"))
        .distinct()
    )
    return filter_by_keys(
        docs, xxhash64(text_of(text_col)), materialize_lookup(rejected), "left_anti"
    )


def _prediction_column(
    docs: DataFrame, model: LanguageModel, text_col: str, penalty: float
) -> Column:
    model_bc = broadcast_model(docs.sparkSession, model)
    return chunked_udf(
        lambda texts: _predict(model_bc.value, texts, penalty), _RESULT_SCHEMA
    )(text_of(text_col))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            for texts in iter_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                for buckets in WordBatch(texts).grams():
                    counts[language] += np.bincount(buckets, minlength=_NUM_BUCKETS)
    for language, totals in counts.items():
        nonzero = np.flatnonzero(totals)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "n": totals[nonzero],
            }
        )


def _predict(model: LanguageModel, texts: pa.Array, penalty: float) -> pa.StructArray:
    words = WordBatch(texts)
    shares = np.zeros((len(texts), len(model.languages)))
    scores = np.zeros(len(texts))
    nonempty = np.flatnonzero(words.per_text)
    if model.languages and len(nonempty):
        ngrams = list(words.grams())
        text_offsets = words.symbols_by_text[nonempty]
        lengths = np.diff(words.symbols_by_text)[nonempty]
        coverage = (
            np.add.reduceat(model.seen.take(ngrams[-1]), text_offsets, dtype=np.int64)
            / lengths
        )
        log_likelihoods = _word_log_likelihoods(model, ngrams, words.starts)
        best_shares, confidence = _choose_languages(
            log_likelihoods,
            words.per_text[nonempty],
            model.log_priors,
            penalty * np.log(lengths),
        )
        shares[nonempty] = best_shares.T
        scores[nonempty] = np.clip(
            best_shares.max(axis=0) * confidence * coverage, 0, 1
        )

    text_idx, lang_idx = np.nonzero(shares)
    order = np.lexsort((-shares[text_idx, lang_idx], text_idx))
    text_idx = text_idx[order]
    lang_idx = lang_idx[order]
    bounds = sizes_to_bounds(np.bincount(text_idx, minlength=len(texts)))
    names = pa.array(model.languages, pa.string()).take(lang_idx)
    return struct_array(
        lang_pred=names.take(
            pa.array(bounds[:-1], mask=np.diff(bounds) == 0)
        ).fill_null(UNDETERMINED),
        score=scores,
        languages=pa.ListArray.from_arrays(
            bounds, struct_array(lang=names, share=shares[text_idx, lang_idx])
        ),
    )


def _word_log_likelihoods(
    model: LanguageModel, ngrams: list[np.ndarray], word_starts: np.ndarray
) -> np.ndarray:
    """Return log-likelihoods by language and word, relative to each word's most likely language."""
    log_likelihoods = np.empty((len(model.languages), len(word_starts)), np.float32)
    # Process four languages at a time to keep the per-symbol arrays small for models with many languages.
    for offset in range(0, len(log_likelihoods), 4):
        table = np.ascontiguousarray(model.log_likelihoods[:, offset : offset + 4])
        per_symbol = sum(table.take(buckets, axis=0) for buckets in ngrams)
        log_likelihoods[offset : offset + 4] = np.add.reduceat(
            per_symbol, word_starts
        ).T
    return np.maximum(
        log_likelihoods - log_likelihoods.max(axis=0), -_MAX_WORD_EVIDENCE
    )


def _choose_languages(
    log_likelihoods: np.ndarray,
    word_counts: np.ndarray,
    log_priors: np.ndarray,
    penalties: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shares of each document's best language set and the confidence in its primary language."""
    monolingual_scores = np.add.reduceat(
        log_likelihoods, sizes_to_bounds(word_counts)[:-1], axis=1, dtype=np.float64
    )
    log_posterior = monolingual_scores + log_priors[:, None]
    shares = np.eye(len(log_likelihoods))[:, log_posterior.argmax(axis=0)]
    best_scores = monolingual_scores.max(axis=0)

    likelihoods = np.exp(log_likelihoods)
    unrestricted_shares, upper_bound = _estimate_shares(
        likelihoods, word_counts, np.ones(shares.shape, bool)
    )
    ranks = np.argsort(np.argsort(-unrestricted_shares, axis=0, kind="stable"), axis=0)
    for n_extra in range(1, len(log_likelihoods)):
        # The fit over all languages is an upper bound, which prunes larger sets for most documents.
        active = upper_bound - n_extra * penalties > best_scores
        if not active.any():
            break
        active_likelihoods = likelihoods.compress(
            np.repeat(active, word_counts), axis=1
        )
        fitted, log_likelihood = _estimate_shares(
            active_likelihoods, word_counts[active], ranks[:, active] <= n_extra
        )
        penalised = log_likelihood - n_extra * penalties[active]
        is_better = penalised > best_scores[active]
        improved = np.flatnonzero(active)[is_better]
        shares[:, improved], best_scores[improved] = (
            fitted[:, is_better],
            penalised[is_better],
        )

    best_log_posterior = best_scores + log_priors[shares.argmax(axis=0)]
    alternative_odds = np.exp(
        np.where(shares == 0, log_posterior - best_log_posterior, -np.inf)
    ).sum(axis=0)
    return shares, 1 / (1 + alternative_odds)


def _estimate_shares(
    likelihoods: np.ndarray, word_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each document's allowed languages; return their shares and the log-likelihood.

    The iteration count is fixed, so a document's result does not depend on the other documents in the batch.
    """
    doc_offsets = sizes_to_bounds(word_counts)[:-1]
    shares = allowed / allowed.sum(axis=0)
    for _ in range(EM_STEPS):
        responsibilities = np.repeat(shares.astype(np.float32), word_counts, axis=1)
        responsibilities *= likelihoods
        marginals = responsibilities.sum(axis=0)
        responsibilities /= marginals
        shares = (
            np.maximum(
                np.add.reduceat(responsibilities, doc_offsets, axis=1) / word_counts,
                _MIN_SHARE,
            )
            * allowed
        )
    return shares / shares.sum(axis=0), np.add.reduceat(
        np.log(marginals), doc_offsets, dtype=np.float64
    )
