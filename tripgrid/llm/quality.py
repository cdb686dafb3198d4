"""Score text quality with kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which reduces the fit to fixed-size
normal equations that are aggregated from per-partition sums. Isotonic regression then maps the ridge scores to the
observed fraction of good documents. It is fitted on leave-one-out scores, so no separate calibration set is needed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.tables import select_id_and_text, clean_labels, settle
from tripgrid.llm.text_statistics import STATISTIC_NAMES, text_statistics
from tripgrid.operators.spreading import skew_join

_ROWS_PER_BLOCK = 2048
_SCORE_BIN_WIDTH = 1 / 512
_MIN_STDDEV = 0.05


class FourierFeatures(NamedTuple):
    """Feature map whose inner products approximate a Gaussian kernel. The last feature is a constant intercept."""

    frequencies: np.ndarray

    @staticmethod
    def draw(widths: np.ndarray, n_features: int, seed: int) -> "FourierFeatures":
        """Sample random frequencies for a kernel with the given width in each input dimension."""
        samples = np.random.default_rng(seed).standard_normal(
            (len(widths), (n_features + 1) // 2)
        )
        return FourierFeatures(samples / widths[:, None])

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        angles = inputs @ self.frequencies
        sinusoids = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([sinusoids, np.ones((len(inputs), 1))])


class QualityModel(NamedTuple):
    """Ridge `weights` over `features`, with a monotonic calibration curve from `ridge_scores` to `probabilities`."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Return the probability that a text with these `text_statistics` is good, or 0 if it has no words."""

        @F.arrow_udf("double")
        def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), _ROWS_PER_BLOCK):
                    scores = (
                        self.features(
                            _to_feature_matrix(batch.slice(start, _ROWS_PER_BLOCK))
                        )
                        @ self.weights
                    )
                    yield pa.array(
                        np.interp(scores, self.ridge_scores, self.probabilities)
                    )

        return F.when(
            statistics[STATISTIC_NAMES.index("log_words")] > 0,
            predict_probability(statistics),
        ).otherwise(0.0)


def score_quality(docs: DataFrame, labels: DataFrame, **options: float) -> DataFrame:
    """Train on `doc_id` and `quality` (0 or 1) from `labels`, and return `doc_id` and `score` for each row of `docs`.

    Null labels and ids are ignored in training, and conflicting labels resolve to 1. Each row is scored on its text
    alone. Null texts and texts without words score 0; if there are no labels, all other texts score 0.5. `options` are
    passed to `fit_quality_model`. Duplicate rows count once per occurrence in the fit. A very long text is processed
    whole by a single task, which needs tens of times the text's size in memory.
    """
    doc_stats = settle(
        select_id_and_text(docs).select(
            "doc_id", text_statistics(F.col("text")).alias("statistics")
        )
    )
    model = fit_quality_model(
        skew_join(doc_stats, clean_labels(labels, "quality"), "doc_id"), **options
    )
    return doc_stats.select("doc_id", model.score(F.col("statistics")).alias("score"))


def fit_quality_model(
    examples: DataFrame,
    n_features: int = 384,
    kernel_width: float = 4.0,
    ridge: float = 0.1,
    seed: int = 1,
) -> QualityModel:
    """Fit a model on all rows of `statistics` and `label`. `kernel_width` is in standard deviations per statistic."""
    examples = settle(examples.select("statistics", "label"))
    stddevs = examples.agg(
        *(F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTIC_NAMES)))
    ).first()
    widths = kernel_width * np.array(
        [max(stddev or 0, _MIN_STDDEV) for stddev in stddevs]
    )
    features = FourierFeatures.draw(widths, n_features, seed)
    gram = _normal_equations(examples, features)
    inverse = np.linalg.inv(gram[:-1, :-1] + ridge * np.eye(len(gram) - 1))
    weights = inverse @ gram[:-1, -1]

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for inputs, labels in _iter_feature_blocks(batches, features):
            leverage = np.einsum("ij,ij->i", inputs @ inverse, inputs)
            yield pa.record_batch(
                {
                    "score": (inputs @ weights - leverage * labels) / (1 - leverage),
                    "label": labels,
                }
            )

    bin_index = F.round(
        F.greatest(F.lit(-1.0), F.least(F.lit(2.0), "score")) / _SCORE_BIN_WIDTH
    )
    scored = examples.mapInArrow(score_leave_one_out, "score double, label double")
    bins = (
        scored.groupBy((bin_index * _SCORE_BIN_WIDTH).alias("score"))
        .agg(F.count("*"), F.sum("label"))
        .collect()
    )
    return QualityModel(
        features, weights, *fit_isotonic_curve(sorted(bins) or [(0.0, 2, 1)])
    )


def fit_isotonic_curve(
    bins: list[tuple[float, int, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm.

    `bins` holds (score, row count, positive count) in ascending order. Return each pool's mean score and mean label.
    """
    pools = []
    for score, n_rows, n_positive in bins:
        pool = np.array([score * n_rows, n_rows, n_positive], float)
        while pools and pools[-1][2] * pool[1] > pool[2] * pools[-1][1]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, n_rows, n_positive = np.transpose(pools)
    return score_sums / n_rows, n_positive / n_rows


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute the Gram matrix of the features, with the label as the last row and column."""
    size = 2 * features.frequencies.shape[1] + 2

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for block in map(np.column_stack, _iter_feature_blocks(batches, features)):
            gram += block.T @ block
        cells = np.flatnonzero(np.triu(gram))
        yield pa.record_batch({"cell": cells, "value": gram.flat[cells]})

    cell_sums = (
        examples.mapInArrow(compute_partial_gram, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    upper = np.zeros((size, size))
    upper.flat[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
    return upper + np.triu(upper, 1).T


def _iter_feature_blocks(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BLOCK):
            block = batch.slice(start, _ROWS_PER_BLOCK)
            yield features(_to_feature_matrix(block["statistics"])), block[
                "label"
            ].to_numpy().astype(float)


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return (
        statistics.flatten().to_numpy().reshape(-1, len(STATISTIC_NAMES)).astype(float)
    )
