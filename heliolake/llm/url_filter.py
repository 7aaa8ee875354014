"""Rule-based URL filtering with a character language model fallback, implemented in pure Spark SQL.

One variable-order Markov model with Witten-Bell smoothing is trained on the URLs the rules allow, and
another on those they block. A URL's score is the per-character log-likelihood ratio of the two models,
which is calibrated on held-out URLs into the probability that the URL should be blocked.

An interpolated model's log-probability is a sum with one term per order, so both models are compiled
into one table of n-gram weights, and scoring is a single join.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    expr,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    sequence,
    split,
    struct,
    var_pop,
    when,
    xxhash64,
)

from heliolake.llm.frames import (
    ascii_lower,
    column,
    materialize_lookup,
    row_key,
    text_of,
)
from heliolake.session import checkpoint_to_storage

ALLOW, BLOCK = "allow", "block"
CALIBRATION_FOLDS = 5

_START, _END = "\x02", "\x03"
# Base probability of a character, with no context.
_UNIFORM_PROBABILITY = 1 / 256
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class UrlModel:
    """N-gram weights and the linear calibration that maps a score to the log-odds of blocking."""

    weights: DataFrame
    order: int
    slope: float
    intercept: float


def apply_rules(
    pages: DataFrame,
    rules: Mapping[str, str],
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, and the matching ``rule`` and ``verdict`` or null.

    The host runs from the first ``://`` to a ``/``, ``?``, ``#`` or the end, with A-Z lower-cased. The path
    runs from there to a ``?``, ``#`` or the end. Both are empty without ``://``; null URLs count as empty.
    ``rules`` maps a host and path prefix, such as ``example.org/es/``, to ALLOW or BLOCK. A rule applies to
    its host and all subdomains. The longest matching rule takes precedence, and ties resolve to BLOCK.
    """
    if any(
        "/" not in rule or verdict not in (ALLOW, BLOCK)
        for rule, verdict in rules.items()
    ):
        raise ValueError(
            f"a rule is a host and a path, and its verdict is {ALLOW} or {BLOCK}"
        )
    url, url_pattern = text_of(url_col), "://([^/?#]*)([^?#]*)"
    parsed = pages.select(
        column(id_col).alias("page_id"),
        url.alias("url"),
        ascii_lower(regexp_extract(url, url_pattern, 1)).alias("host"),
        regexp_extract(url, url_pattern, 2).alias("path"),
    )
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] == ALLOW, rule)
    )
    rule_matches = (
        when(_matches_rule(rule), array(lit(rule), lit(rules[rule])))
        for rule in ranked_rules
    )
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def fit(labelled: DataFrame, order: int = 4, min_count: int = 5) -> UrlModel:
    """Fit a model on the distinct (``url``, ``verdict``) pairs of all labelled rows.

    A context of up to ``order`` characters is used if it occurs at least ``min_count`` times, regardless of
    the number of URLs. Weights that exceed the broadcast limit fall back to a shuffle join. One URL in
    CALIBRATION_FOLDS is held out for calibration. If that set lacks a class or contradicts the models, the
    raw score is used as the log-odds. Every score is 0 unless the training set contains both classes.
    """
    examples = labelled.where(col("verdict").isin(ALLOW, BLOCK)).select(
        text_of("url").alias("url"), (col("verdict") == BLOCK).alias("blocked")
    )
    examples = checkpoint_to_storage(examples.distinct())
    is_held_out = pmod(xxhash64("url"), lit(CALIBRATION_FOLDS)) == 0
    training_urls = examples.where(~is_held_out)
    has_both_classes = training_urls.select("blocked").distinct().count() == 2
    weights = materialize_lookup(
        _fit_ngram_weights(training_urls.where(lit(has_both_classes)), order, min_count)
    )

    calibration_urls = examples.where(is_held_out).select(
        "url", struct(xxhash64("url"), "blocked").alias("key")
    )
    return UrlModel(
        weights, order, *_fit_calibration(_score_urls(calibration_urls, weights, order))
    )


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    max_block_probability: float = 0.5,
) -> DataFrame:
    """Return the columns of ``apply_rules`` with a verdict for every row, plus ``score`` and ``p_block``.

    A URL that matches no rule, even if null, empty or malformed, is blocked when ``p_block`` exceeds
    ``max_block_probability``. If no model is given, one is fitted on the pages labelled by the rules.
    """
    labelled = checkpoint_to_storage(apply_rules(pages, rules, id_col, url_col))
    model = model or fit(labelled)
    keyed = labelled.withColumn("key", row_key("page_id", "url"))
    scored = keyed.join(_score_urls(keyed, model.weights, model.order), "key")
    p_block = 1 / (1 + exp(-model.slope * col("score") - model.intercept))
    model_verdict = when(p_block > max_block_probability, BLOCK).otherwise(ALLOW)
    return scored.withColumns(
        {"verdict": coalesce("verdict", model_verdict), "p_block": p_block}
    ).drop("key")


def _matches_rule(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    in_domain = concat(lit("."), "host").endswith(ascii_lower(lit(f".{host}")))
    return in_domain & col("path").startswith(slash + path)


def _explode_suffixes(urls: DataFrame, key_col: str, order: int) -> DataFrame:
    """Emit a row per URL character and boundary marker; ``tail`` holds it and the next ``order`` characters."""
    padded_url = concat(
        lit(_START), regexp_replace("url", f"[{_START}{_END}]", "\ufffd"), lit(_END)
    )
    with_chars = urls.select(
        key_col, explode(array(split(padded_url, ""))).alias("characters")
    )
    with_positions = with_chars.selectExpr(
        "*", "explode(sequence(1, size(characters))) AS place"
    )
    return with_positions.selectExpr(
        key_col, f"array_join(slice(characters, place, {order + 1}), '') AS tail"
    )


def _explode_ngrams(tails: DataFrame) -> DataFrame:
    """Emit a row per n-gram, including the empty context for every character except the start marker."""
    sizes = sequence(col("tail").startswith(_START).cast("int"), length("tail"))
    with_sizes = tails.withColumn("size", explode(sizes))
    return with_sizes.withColumn("piece", expr("substr(tail, 1, size)")).drop(
        "tail", "size"
    )


def _fit_ngram_weights(
    training_urls: DataFrame, order: int, min_count: int
) -> DataFrame:
    """Compute each n-gram's contribution to a URL's log-likelihood ratio of blocked to allowed.

    Let ``n`` be an n-gram's count, and ``total`` and ``kinds`` the total and distinct counts of characters
    following its context. Then P = (n + kinds * P') / (total + kinds), where P' is the lower-order estimate.
    The context adds log(kinds / (total + kinds)) to log P', and the n-gram adds log(1 + n / (kinds * P')).
    """
    tail_counts = (
        _explode_suffixes(training_urls, "blocked", order)
        .groupBy("blocked", "tail")
        .count()
    )
    ngrams = (
        _explode_ngrams(tail_counts)
        .where(~col("piece").isin("", _START))
        .groupBy("blocked", "piece")
    )
    ngrams = ngrams.agg(
        F.sum("count").alias("n"),
        expr("substr(piece, 1, length(piece) - 1) AS context"),
    )
    # The alphabet size limits how many distinct characters follow a context, bounding these window partitions.
    context_window = "OVER (PARTITION BY context, blocked)"
    ngrams = ngrams.selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY context) AS support",
        f"sum(n) {context_window} AS total",
        f"count(*) {context_window} AS kinds",
    )
    ngrams = checkpoint_to_storage(
        ngrams.where(f"support >= {min_count} OR context = ''")
    )

    suffixes = ngrams.selectExpr(
        "blocked", "piece", "explode(sequence(1, length(piece))) AS size"
    )
    suffix_counts = ngrams.selectExpr(
        "blocked", "piece AS suffix", "n", "total", "kinds"
    )
    backoff_chains = (
        suffixes.withColumn("suffix", expr("right(piece, size)"))
        .join(suffix_counts, ["blocked", "suffix"])
        .groupBy("blocked", "piece")
        .agg(expr("sort_array(collect_list(struct(size, n, total, kinds))) AS chain"))
    )
    interpolate_sql = (
        "(p, gram) -> (gram.n + gram.kinds * p) / (gram.total + gram.kinds)"
    )
    backoff_prob_sql = f"aggregate(slice(chain, 1, size(chain) - 1), {_UNIFORM_PROBABILITY}D, {interpolate_sql})"
    ngram_sql = "element_at(chain, -1)"
    ngram_terms = backoff_chains.selectExpr(
        "blocked",
        "piece",
        f"log1p({ngram_sql}.n / ({ngram_sql}.kinds * {backoff_prob_sql})) AS term",
    )
    context_terms = ngrams.selectExpr(
        "blocked", "context AS piece", "ln(kinds / (total + kinds)) AS term"
    )
    terms = ngram_terms.unionByName(context_terms.distinct())
    return terms.groupBy("piece").agg(expr("sum(if(blocked, term, -term)) AS weight"))


def _score_urls(urls: DataFrame, weights: DataFrame, order: int) -> DataFrame:
    """Return the ``score`` of each ``key``: its URL's log-likelihood ratio per predicted character."""
    weighted_ngrams = _explode_ngrams(_explode_suffixes(urls, "key", order)).join(
        weights, "piece", "left"
    )
    return weighted_ngrams.groupBy("key").agg(
        expr("coalesce(sum(weight), 0) / count_if(piece = '') AS score")
    )


def _fit_calibration(scores: DataFrame) -> tuple[float, float]:
    """Fit the log-odds slope and intercept, assuming Gaussian per-class scores with a pooled variance."""
    moments = scores.groupBy("key.blocked").agg(
        count("*"), avg("score"), var_pop("score")
    )
    match sorted(moments.collect()):
        case [
            (_, n_allowed, mean_allowed, var_allowed),
            (_, n_blocked, mean_blocked, var_blocked),
        ] if (
            mean_blocked > mean_allowed
        ):
            pooled_variance = (n_allowed * var_allowed + n_blocked * var_blocked) / (
                n_allowed + n_blocked
            )
            slope = (mean_blocked - mean_allowed) / max(pooled_variance, _MIN_VARIANCE)
            return (
                slope,
                log(n_blocked / n_allowed) - slope * (mean_allowed + mean_blocked) / 2,
            )
        case _:
            return 1.0, 0.0
