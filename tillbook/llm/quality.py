"""Document quality classification from text and site signals, using hierarchical empirical Bayes.

A logistic regression on text features gives each document a log-likelihood ratio. The prior comes
from other documents on the same site: the host's rate of good documents is shrunk toward the
corpus rate, and the path's rate toward the host's. The shrinkage strength is estimated from the
variance between hosts, and between the paths of a host, in excess of sampling noise. Sparse sites
therefore fall back to the global prior, and the site has no effect when sites do not differ.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    regexp_extract,
    tanh,
    to_json,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.arrays import pack_lists, split_text_batches
from tillbook.llm.frames import parse_host_and_path, deduplicate_by_id, workspace
from tillbook.llm.text_features import FEATURE_NAMES, extract_text_features
from tillbook.sources.scratch import materialize_with_metrics

# Minimum and maximum weight of the parent's posterior, as a pseudo-count of documents.
_PRIOR_STRENGTH_BOUNDS = (1.0, 1e6)
_RIDGE_PENALTY = 1.0
_MIN_STDDEV = 0.01
_NEWTON_STEPS = 50


def extract_site_levels(url: Column) -> list[Column]:
    """Extract the site hierarchy from a URL: the host and the first directory of the path."""
    host, path = parse_host_and_path(url)
    return [host, regexp_extract(path, r"\A/[^/]*/", 0)]


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    site_cols: Sequence[Column | str] = ("host", "path"),
    threshold: float = 0.5,
    max_training_rows: int = 50_000,
) -> DataFrame:
    """Score each document, returning doc_id, text_score, site_priors, quality and keep.

    `site_cols` lists the levels of the site hierarchy, coarsest first, for example as returned by
    `extract_site_levels`. Null is treated as a regular value.

    `labels` has doc_id and quality (0 or 1). The text classifier is fitted on at most
    `max_training_rows` labelled documents, sampled by hash. Site statistics cover all documents,
    using the label where available and the text score otherwise.

    `text_score` is the probability that a document is good given only its text. `site_priors` holds
    the posterior rate of good documents at each level, excluding the document itself. `quality`
    combines the finest-level prior with the text's likelihood ratio, and `keep` is true if it is
    at least `threshold`.

    Null texts and texts without words score 0 and are not kept. Labels other than 0 and 1, and
    labels of unknown documents, are ignored; multiple labels for a document are averaged. The text
    contributes no evidence unless both classes are present, and with no labels all quality is 0.5.
    Texts may have any length. Rows with a null doc_id are dropped, and the rest are deduplicated by
    doc_id (keeping the greatest text). Other columns are ignored. Empty input gives empty output.
    """
    if not site_cols:
        raise ValueError("name at least one level of site")
    levels = [f"site_{depth}" for depth in range(len(site_cols))]
    values = array(
        *((col(c) if isinstance(c, str) else c).cast("string") for c in site_cols)
    )
    keys = [
        to_json(F.slice(values, 1, i + 1)).alias(name) for i, name in enumerate(levels)
    ]
    with workspace(docs.sparkSession) as persist_result:
        features_df = _with_features(
            deduplicate_by_id(docs.select("doc_id", *keys, "text"))
        )
        valid_labels = labels.filter(col("quality").isin(0, 1))
        doc_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
        is_training = isnotnull("label") & col("has_words")
        features_df, metrics = materialize_with_metrics(
            features_df.join(doc_labels, "doc_id", "left"),
            labelled=count_if(is_training),
        )
        model = TextModel.fit(
            features_df.filter(is_training), metrics["labelled"], max_training_rows
        )

        has_words = col("has_words")
        log_odds = model.log_odds(col("features"))
        text_score = when(has_words, _sigmoid(log_odds)).otherwise(0.0)
        scored_df = features_df.withColumn("good", coalesce("label", text_score))
        priors_df = _with_site_priors(scored_df, scored_df.filter(has_words), levels)
        prior = element_at("site_priors", -1)
        posterior_log_odds = (
            log(prior) - log(1 - prior) + (log_odds - model.base_log_odds)
        )
        quality = F.round(
            when(has_words, _sigmoid(posterior_log_odds)).otherwise(0.0), 9
        )
        result = priors_df.select(
            "doc_id",
            text_score.alias("text_score"),
            transform("site_priors", lambda rate: F.round(rate, 9)).alias(
                "site_priors"
            ),
            quality.alias("quality"),
            (has_words & (quality >= threshold)).alias("keep"),
        )
        return persist_result(result)


@dataclass(frozen=True)
class TextModel:
    """A logistic regression on FEATURE_NAMES, with the base log-odds of its training labels."""

    weights: tuple[float, ...]
    intercept: float
    base_log_odds: float

    @classmethod
    def fit(cls, training_df: DataFrame, n_rows: int, max_rows: int) -> "TextModel":
        """Fit by Newton's method on at most `max_rows` of the `n_rows` training rows."""
        bucket = pmod(xxhash64("doc_id"), lit(max(n_rows, 1)))
        sample = (
            training_df.filter(bucket < max_rows)
            .orderBy(bucket, "doc_id")
            .limit(max_rows)
        )
        table = sample.select("features", "label").toArrow()
        targets = table["label"].to_numpy()
        base_log_odds = math.log(
            (targets.sum() + 1) / (len(targets) - targets.sum() + 1)
        )
        if len(np.unique(targets)) < 2:
            return cls((0.0,) * len(FEATURE_NAMES), base_log_odds, base_log_odds)

        features = (
            table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(targets), -1)
        )
        mean = features.mean(axis=0)
        stddev = np.maximum(features.std(axis=0), _MIN_STDDEV)
        design = np.column_stack(((features - mean) / stddev, np.ones(len(features))))
        coefs = np.zeros(design.shape[1])
        ridge = _RIDGE_PENALTY * np.eye(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = (1 + np.tanh(design @ coefs / 2)) / 2
            hessian = (design.T * (probs * (1 - probs))) @ design + ridge
            step = np.linalg.solve(
                hessian, design.T @ (targets - probs) - ridge @ coefs
            )
            coefs += step
            if np.abs(step).max() < 1e-8:
                break
        weights = coefs[:-1] / stddev
        return cls(
            tuple(weights.tolist()), float(coefs[-1] - weights @ mean), base_log_odds
        )

    def log_odds(self, features: Column) -> Column:
        terms = (features[i] * weight for i, weight in enumerate(self.weights))
        return sum(terms, lit(self.intercept))


def _sigmoid(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2


def _with_features(docs: DataFrame) -> DataFrame:
    """Replace `text` with `has_words` and `features`."""

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            n_words, matrix = extract_text_features(batch["text"])
            features = pack_lists(
                matrix.ravel(), len(FEATURE_NAMES) * np.arange(len(matrix) + 1)
            )
            output = batch.drop_columns("text").append_column(
                "has_words", pa.array(n_words > 0)
            )
            yield output.append_column("features", features)

    base_ddl = docs.drop("text").schema.toNullable().toDDL()
    return docs.mapInArrow(
        featurize_batches, f"{base_ddl}, has_words boolean, features array<double>"
    )


def _with_site_priors(
    docs: DataFrame, observations: DataFrame, levels: list[str]
) -> DataFrame:
    """Add `site_priors`, estimated from the `good` column of `observations`.

    Each level's update excludes the documents in the next level down, and the last level excludes
    the document itself. Every other document is therefore counted exactly once in the hierarchy.
    """
    sums = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    leaf_stats, totals = materialize_with_metrics(
        observations.withColumn("n", lit(1.0)).groupBy(levels).agg(*sums),
        n=sums[0],
        good=sums[1],
    )
    global_rate = ((totals["good"] or 0) + 1) / ((totals["n"] or 0) + 2)

    strengths, level_counts = [], []
    for parent, level in pairwise([lit(""), *map(col, levels)]):
        site_stats = leaf_stats.groupBy(parent.alias("parent"), level).agg(*sums)
        strengths.append(_estimate_prior_strength(site_stats, global_rate))
        name = site_stats.columns[1]
        docs = docs.join(
            site_stats.drop("parent").toDF(name, f"{name}_n", f"{name}_good"),
            name,
            "left",
        )
        level_counts.append(
            [coalesce(f"{name}_{suffix}", lit(0.0)) for suffix in ("n", "good")]
        )
    self_count = col("has_words").cast("double")
    level_counts.append([self_count, self_count * col("good")])

    priors = [lit(global_rate)]
    for strength, ((n, good), (child_n, child_good)) in zip(
        strengths, pairwise(level_counts)
    ):
        priors.append(
            (good - child_good + strength * priors[-1]) / (n - child_n + strength)
        )
    clipped = (greatest(least(prior, lit(1 - 1e-9)), lit(1e-9)) for prior in priors[1:])
    return docs.withColumn("site_priors", array(*clipped))


def _estimate_prior_strength(site_stats: DataFrame, global_rate: float) -> float:
    """Estimate the beta prior's effective sample size from how sites vary around their parents.

    Uses the method of moments: the between-site sum of squares within each parent, minus the part
    expected from sampling noise, estimates the variance of the true site rates.
    """
    n, good = col("n"), col("good")
    parent_stats = site_stats.groupBy("parent").agg(
        (F.sum(good * good / n) - F.sum(good) ** 2 / F.sum(n)).alias("between"),
        (count("*") - 1).alias("freedom"),
        (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("weight"),
    )
    ss_between, dof, weight = (
        parent_stats.groupBy().sum("between", "freedom", "weight").first()
    )
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    variance = global_rate * (1 - global_rate)
    if not dof or ss_between <= dof * variance:
        return max_strength
    return min(
        max(variance * weight / (ss_between - dof * variance) - 1, min_strength),
        max_strength,
    )
