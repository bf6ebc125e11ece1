"""Document quality scoring with hierarchical empirical Bayes.

A logistic classifier scores each document from its text statistics. The probabilities are summed
per path and per host, and a nested ANOVA estimates the variance between hosts and between paths
within a host. Each host's rate is shrunk toward the corpus rate and each path's rate toward its
host's, with stronger shrinkage for smaller groups. The shrunk rate, computed leave-one-out, is the
prior that is combined with the document's own log-likelihood ratio.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.batches import use_small_batches
from formbook.llm.columns import null_safe_key, utf8_bytes
from formbook.llm.frames import attach, row_no
from formbook.llm.text_statistics import STATISTIC_NAMES, text_statistics
from formbook.llm.url_filter import url_host, url_path
from formbook.sources.scratch import materialize, staged

_NEWTON_STEPS = 100
_RATE_EPSILON = 1e-3
# Lower and upper bounds on prior strength, as a pseudo-count of documents.
_WEAKEST, _STRONGEST = 1.0, 1e9


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression coefficients and the positive rate of the training examples."""

    weights: tuple[float, ...]
    intercept: float
    base_rate: float


@dataclass(frozen=True)
class SitePriors:
    """Corpus-wide quality rate and the prior strength (document pseudo-count) at each level."""

    rate: float
    host_strength: float
    path_strength: float


def url_site_levels(url: Column) -> tuple[Column, Column]:
    """Return a URL's host and top-level directory, the two levels for :func:`score_quality`."""
    return url_host(url), F.regexp_extract(url_path(url), "^/[^/]*/", 0)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    *,
    threshold: float = 0.5,
    max_examples: int = 200_000,
) -> DataFrame:
    """Score the quality of each document from its text and its site.

    Returns ``doc_id``, ``text_score``, ``host_prior``, ``path_prior``, ``score`` and ``keep`` for
    each row. ``text_score`` is the classifier's probability from the text alone, and ``score`` is
    the posterior probability given the site prior.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). The classifier is fitted on a deterministic
    sample of at most ``max_examples`` labelled rows; all other steps use every row.

    Null labels are ignored, and multiple labels for one document are averaged. With no labels, all
    scores are 0.5. A null host or path is treated as a regular value. Null text and text without
    words are scored as empty and never kept. Duplicate rows are counted separately, and empty input
    returns no rows.
    """
    features = materialize(_extract_features(docs, host, path))
    classifier = fit_classifier(features, labels, max_examples)
    terms = (
        F.col(name) * w
        for name, w in zip(STATISTIC_NAMES, classifier.weights, strict=True)
    )
    log_odds = sum(terms, F.lit(classifier.intercept))
    log_likelihood_ratio = log_odds - _logit(F.lit(classifier.base_rate))
    scored = features.withColumns(
        {"text_score": _sigmoid(log_odds), "evidence": log_likelihood_ratio}
    )
    scored = scored.withColumn("has_words", F.col("log_words") > 0).drop(
        *STATISTIC_NAMES
    )

    score = _sigmoid(F.col("evidence") + _logit(F.col("path_prior")))
    return with_site_priors(scored).select(
        "doc_id",
        "text_score",
        "host_prior",
        "path_prior",
        score.alias("score"),
        (F.col("has_words") & (score >= threshold)).alias("keep"),
    )


def fit_classifier(
    features: DataFrame, labels: DataFrame, max_examples: int
) -> QualityClassifier:
    """Fit an L2-regularised logistic regression on a bounded sample using Newton's method."""
    valid_labels = labels.na.drop(subset=["doc_id", "quality"])
    fraction = min(1.0, max_examples / max(valid_labels.count(), 1))
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    sample = (
        valid_labels.filter(sample_key < fraction)
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    examples = (
        attach(features, sample, "doc_id", "inner")
        .orderBy(sample_key, *STATISTIC_NAMES)
        .limit(max_examples)
        .select("quality", *STATISTIC_NAMES)
        .toArrow()
    )
    target, *feature_columns = (
        column.to_numpy().astype(float) for column in examples.columns
    )
    if not len(target):
        return QualityClassifier((0.0,) * len(STATISTIC_NAMES), 0.0, 0.5)

    feature_matrix = np.column_stack(feature_columns)
    mean = feature_matrix.mean(axis=0)
    scale = np.maximum(feature_matrix.std(axis=0), 0.01)
    design = np.column_stack(
        [(feature_matrix - mean) / scale, np.ones(len(feature_matrix))]
    )
    coefs = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = 0.5 + 0.5 * np.tanh(design @ coefs / 2)
        hessian = (design.T * (predicted * (1 - predicted))) @ design + np.eye(
            len(coefs)
        )
        step = np.linalg.solve(hessian, design.T @ (target - predicted) - coefs)
        coefs += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    weights = coefs[:-1] / scale
    base_rate = float(target.sum() + 1) / (len(target) + 2)
    return QualityClassifier(
        tuple(weights.tolist()), float(coefs[-1] - weights @ mean), base_rate
    )


def with_site_priors(scored: DataFrame) -> DataFrame:
    """Add ``host_prior`` and ``path_prior`` to rows with ``host``, ``site`` and ``text_score``."""
    text_score = F.col("text_score")
    path_sums = scored.groupBy("host", "site").agg(
        F.count("*").cast("double").alias("n"),
        F.sum(text_score).alias("good"),
        F.sum(text_score * text_score).alias("squares"),
    )
    with staged(path_sums) as path_stats, staged(
        _aggregate_by_host(path_stats)
    ) as host_stats:
        priors = _estimate_priors(host_stats)
        host_totals = host_stats.select("host", "host_n", "host_good")
        site_stats = materialize(
            attach(path_stats, host_totals, "host", spread_by="site").drop(
                "host", "squares"
            )
        )

    n, good, host_n, host_good = map(F.col, ("n", "good", "host_n", "host_good"))
    pseudo_positives = priors.host_strength * priors.rate
    host_prior = (pseudo_positives + host_good - text_score) / (
        priors.host_strength + host_n - 1
    )
    # Estimate the host rate from its other paths only, since this path's documents are added below.
    other_paths_weight = priors.host_strength + host_n - n
    other_paths_rate = (pseudo_positives + host_good - good) / other_paths_weight
    strength = 1 / (1 / other_paths_weight + 1 / priors.path_strength)
    path_prior = (strength * other_paths_rate + good - text_score) / (strength + n - 1)
    return attach(scored, site_stats, "site").withColumns(
        {"host_prior": F.round(host_prior, 12), "path_prior": F.round(path_prior, 12)}
    )


def _extract_features(docs: DataFrame, host: Column, path: Column) -> DataFrame:
    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(
                [text_statistics(text.as_py()) for text in batch["text"]], np.float32
            )
            keys = batch.drop_columns("text")
            yield pa.record_batch(
                [*keys.columns, *values.T], [*keys.column_names, *STATISTIC_NAMES]
            )

    use_small_batches(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        null_safe_key(host).alias("host"),
        F.to_json(F.array(host.cast("string"), path.cast("string"))).alias("site"),
        utf8_bytes("text").alias("text"),
    )
    feature_schema = ", ".join(f"{name} float" for name in STATISTIC_NAMES)
    features = texts.mapInArrow(
        featurize_batches, f"doc_id long, host string, site string, {feature_schema}"
    )
    return features.select("*", row_no())


def _aggregate_by_host(path_stats: DataFrame) -> DataFrame:
    return path_stats.groupBy("host").agg(
        F.sum("n").alias("host_n"),
        F.sum("good").alias("host_good"),
        F.count("*").alias("paths"),
        F.sum("squares").alias("squares"),
        F.expr("sum(good * good / n) AS path_squares"),
        F.expr("sum(n * n) AS path_pairs"),
    )


def _estimate_priors(host_stats: DataFrame) -> SitePriors:
    """Derive priors from method-of-moments estimates of document, path and host variance."""
    totals = host_stats.selectExpr(
        "count(*) AS hosts",
        "sum(paths) AS paths",
        "sum(host_n) AS n",
        "sum(host_good) AS good",
        "sum(squares) AS squares",
        "sum(path_squares) AS path_squares",
        "sum(host_good * host_good / host_n) AS host_squares",
        "sum(path_pairs) AS path_pairs",
        "sum(path_pairs / host_n) AS nested_pairs",
        "sum(host_n * host_n) AS host_pairs",
    ).first()
    if not totals.hosts:
        return SitePriors(0.5, _STRONGEST, _STRONGEST)

    def estimate_variance(sum_of_squares: float, dof: float) -> float:
        return max(sum_of_squares, 0.0) / dof if dof > 1e-6 else 0.0

    rate = totals.good / totals.n
    within_var = estimate_variance(
        totals.squares - totals.path_squares, totals.n - totals.paths
    )
    within_var = within_var if totals.n > totals.paths else rate * (1 - rate)
    path_var = estimate_variance(
        totals.path_squares
        - totals.host_squares
        - (totals.paths - totals.hosts) * within_var,
        totals.n - totals.nested_pairs,
    )
    explained_ss = (totals.hosts - 1) * within_var + (
        totals.nested_pairs - totals.path_pairs / totals.n
    ) * path_var
    host_var = estimate_variance(
        totals.host_squares - totals.good * rate - explained_ss,
        totals.n - totals.host_pairs / totals.n,
    )

    def prior_strength(between_var: float) -> float:
        return (
            min(max(within_var / between_var, _WEAKEST), _STRONGEST)
            if between_var
            else _STRONGEST
        )

    return SitePriors(rate, prior_strength(host_var), prior_strength(path_var))


def _sigmoid(log_odds: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(log_odds / 2)


def _logit(rate: Column) -> Column:
    clipped = F.least(F.greatest(rate, F.lit(_RATE_EPSILON)), F.lit(1 - _RATE_EPSILON))
    return F.log(clipped / (1 - clipped))
