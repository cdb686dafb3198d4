"""Score texts for toxicity after deobfuscating them.

Texts are deobfuscated before both training and scoring. The classifier's features (`markers`) are the words and word
prefixes that are significantly over-represented in toxic examples. Their counts feed a logistic regression with
sparse, non-negative weights, so benign words cannot cancel out an insult. The counts stay in Spark; only those of
candidate features are collected to the driver for fitting.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    mark_run_starts,
    lookup_sorted,
    mix64,
    parent_indices,
    run_offsets,
    segment_sums,
)
from tripgrid.llm.deobfuscation import CharacterModel
from tripgrid.llm.tables import select_id_and_text, clean_labels, settle
from tripgrid.llm.texts import WordSequences, iter_word_chunks, iter_bounded_batches
from tripgrid.operators.spreading import skew_join, materialize_lookup_table

TOXICITY_THRESHOLD = 0.3

_PREFIX_LENGTHS = range(3, 13)
_ROW_BITS, _FILTER_BITS = 20, 20
_MIN_Z_SCORE = 3.0
_FIRST_MARKERS = 512


class FeatureVocabulary(NamedTuple):
    """Sorted hashes of the words and word prefixes used as classifier features."""

    hashes: np.ndarray

    def measure(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return COO-format features (text index, feature index, log-scaled count) and each text's log length."""
        prefilter = np.zeros(2**_FILTER_BITS, bool)
        entry_keys = []
        n_words = 0
        prefilter[self.hashes % len(prefilter)] = True
        for words in iter_word_chunks(texts):
            n_words += np.diff(words.bounds)
            for rows, hashes in _features(words):
                candidates = np.flatnonzero(
                    prefilter.take(hashes & (len(prefilter) - 1))
                )
                found, feature_indices = lookup_sorted(self.hashes, hashes[candidates])
                entry_keys.append(rows[candidates[found]] << 32 | feature_indices)
        entry_keys, counts = np.unique(np.concatenate(entry_keys), return_counts=True)
        return (
            *np.divmod(entry_keys, 2**32),
            np.log2(1 + counts),
            np.log((1 + n_words) / 150),
        )


class ToxicityModel(NamedTuple):
    """A fitted toxicity classifier, with zero-weight features pruned.

    `weights` holds one weight per feature in `markers`, followed by the log-length weight and the intercept.
    """

    characters: CharacterModel
    markers: FeatureVocabulary
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that `text` is toxic. Null is treated as empty; very long texts are read in chunks."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in self.characters.restore_batches(batches):
                yield pa.array(
                    _predict_probabilities(self.weights, *self.markers.measure(texts))
                )

        return toxicity(text.cast("string"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 24_000,
    sparsity: float = 0.5,
) -> ToxicityModel:
    """Train a toxicity model on the texts in `docs` and the `doc_id` and `toxic` (0 or 1) columns of `labels`.

    The character model is fitted on all texts. The classifier is trained on at most `max_examples` labelled documents,
    sampled by ID hash, and considers every feature selected from them. Null labels and IDs are ignored, conflicting
    labels resolve to 1, and duplicate IDs keep the lexicographically greatest text. Without any labels, no text is
    classified as toxic.
    """
    texts = select_id_and_text(docs)
    character_model = CharacterModel.fit(texts)
    matched_labels = clean_labels(labels, "toxic").join(
        texts.select("doc_id").distinct(), "doc_id"
    )
    labelled = skew_join(
        texts,
        materialize_lookup_table(
            matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
        ),
        "doc_id",
    )
    examples = labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    examples = settle(
        examples.select(
            "doc_id", "label", character_model.restored(F.col("text")).alias("text")
        )
    )
    vocabulary = _select_features(examples)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            rows, feature_indices, counts, log_lengths = vocabulary.measure(
                batch["text"]
            )
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
            entries = pa.StructArray.from_arrays(
                [vocabulary.hashes[feature_indices], counts], ["marker", "count"]
            )
            feature_columns = {
                "length": log_lengths,
                "entries": to_list_array(offsets, entries),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "label": batch["label"]} | feature_columns
            )

    schema = "doc_id long, label int, length double, entries array<struct<marker long, count double>>"
    features = examples.mapInArrow(extract_features, schema).coalesce(
        docs.sparkSession.sparkContext.defaultParallelism
    )
    return ToxicityModel(
        character_model, *_fit_feature_weights(settle(features), sparsity)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`. Each score depends only on the row's own text."""
    return docs.where(model.score(F.col("text")) < threshold)


def _features(words: WordSequences) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, hashes) for all whole words, then for the word prefixes of each length."""
    rows = parent_indices(np.diff(words.bounds))
    positions = words.starts
    ends = words.ends
    yield rows, (words.hashes() >> (_ROW_BITS + 1)).view(np.int64)
    hash_state = np.ones(len(rows), np.uint64)
    for length in range(1, _PREFIX_LENGTHS.stop):
        hash_state = (hash_state + words.data.take(positions)) * GOLDEN_RATIO_64
        if length in _PREFIX_LENGTHS:
            yield rows, (mix64(hash_state) >> (_ROW_BITS + 1)).view(np.int64)
        active = np.flatnonzero(positions + 1 < ends)
        rows = rows[active]
        positions = positions[active] + 1
        ends = ends[active]
        hash_state = hash_state[active]


def _merge_unique(arrays: list[np.ndarray]) -> np.ndarray:
    values = np.sort(np.concatenate(arrays))
    return values[mark_run_starts(values)]


def _select_features(examples: DataFrame) -> FeatureVocabulary:
    """Select the features whose toxic document rate is at least `_MIN_Z_SCORE` standard errors above the base rate."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            entry_keys = np.zeros(0, np.int64)
            for words in iter_word_chunks(batch["text"]):
                entry_keys = _merge_unique(
                    [
                        entry_keys,
                        *(
                            hashes << _ROW_BITS | rows
                            for rows, hashes in _features(words)
                        ),
                    ]
                )
            features, rows = np.divmod(entry_keys, 2**_ROW_BITS)
            offsets = run_offsets(mark_run_starts(features))
            n_toxic = segment_sums(batch["label"].to_numpy()[rows], offsets)
            yield pa.record_batch(
                {
                    "feature": features[offsets[:-1]],
                    "n_docs": np.diff(offsets),
                    "n_toxic": n_toxic,
                }
            )

    n_examples, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    base_rate = (n_toxic + 0.5) / (n_examples + 1)
    z_score = (F.sum("n_toxic") - base_rate * F.sum("n_docs")) / F.sqrt(
        base_rate * (1 - base_rate) * F.sum("n_docs")
    )
    counts = examples.mapInArrow(
        count_features, "feature long, n_docs long, n_toxic long"
    )
    significant = (
        counts.groupBy("feature")
        .agg(z_score.alias("z"))
        .where(F.col("z") >= _MIN_Z_SCORE)
    )
    return FeatureVocabulary(np.sort(significant.toArrow()["feature"].to_numpy()))


def _predict_probabilities(
    weights: np.ndarray,
    rows: np.ndarray,
    feature_indices: np.ndarray,
    counts: np.ndarray,
    log_lengths: np.ndarray,
) -> np.ndarray:
    log_odds = (
        np.bincount(rows, weights[feature_indices] * counts, len(log_lengths))
        + weights[-2] * log_lengths
        + weights[-1]
    )
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_feature_weights(
    features: DataFrame, sparsity: float
) -> tuple[FeatureVocabulary, np.ndarray]:
    """Fit the model with an active-set method and return the positive-weight features and the model weights.

    In each round, Spark computes the loss gradient for every feature. The features with the steepest negative gradient
    join the active set, which grows geometrically until none are left to add. Zero is the optimal weight for the rest.
    """
    examples = features.select("doc_id", "label", "length").toArrow().sort_by("doc_id")
    ids, labels, log_lengths = (column.to_numpy() for column in examples.columns)
    entries = features.select("doc_id", F.inline("entries"))
    spark = features.sparkSession
    active_entries = pa.table(
        {"doc_id": ids[:0], "marker": ids[:0], "count": log_lengths[:0]}
    )
    while True:
        hashes, feature_indices = np.unique(
            active_entries["marker"].to_numpy(), return_inverse=True
        )
        matrix = (
            np.searchsorted(ids, active_entries["doc_id"].to_numpy()),
            feature_indices,
            active_entries["count"].to_numpy(),
            log_lengths,
        )
        weights = _fit_logistic_regression(matrix, labels, len(hashes), sparsity)
        errors = spark.createDataFrame(
            pa.table(
                {
                    "doc_id": ids,
                    "error": _predict_probabilities(weights, *matrix) - labels,
                }
            )
        )
        descent = -(F.sum(F.col("error") * F.col("count")) + sparsity) / F.sqrt(
            F.sum(F.col("count") ** 2)
        )
        entry_errors = features.join(F.broadcast(errors), "doc_id").select(
            "error", F.inline("entries")
        )
        candidates = (
            entry_errors.groupBy("marker")
            .agg(F.round(descent, 9).alias("descent"))
            .where("descent > 0")
        )
        top_candidates = (
            candidates.orderBy(F.desc("descent"), "marker")
            .limit(2 * len(hashes) + _FIRST_MARKERS)
            .toArrow()
        )
        new_features = pa.table(
            {"marker": np.setdiff1d(top_candidates["marker"].to_numpy(), hashes)}
        )
        if not len(new_features):
            nonzero = np.flatnonzero(weights[:-2])
            return FeatureVocabulary(hashes[nonzero]), np.append(
                weights[nonzero], weights[-2:]
            )
        new_entries = (
            entries.join(F.broadcast(spark.createDataFrame(new_features)), "marker")
            .select(entries.columns)
            .toArrow()
        )
        active_entries = pa.concat_tables(
            [active_entries, new_entries.cast(active_entries.schema)]
        )
        active_entries = active_entries.sort_by(
            [("doc_id", "ascending"), ("marker", "ascending")]
        )


def _fit_logistic_regression(
    matrix: tuple[np.ndarray, ...],
    labels: np.ndarray,
    n_features: int,
    sparsity: float,
    n_steps: int = 400,
) -> np.ndarray:
    """Minimise log loss with Adam, using non-negative feature weights with an L1 penalty of strength `sparsity`.

    The log-length weight is constrained to be non-positive, so a text is never classified as toxic just for being
    longer than all training examples.
    """
    rows, feature_indices, counts, log_lengths = matrix
    prior = np.append(np.zeros(n_features + 1), -3.0)
    weights = prior.copy()
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, n_steps + 1):
        errors = _predict_probabilities(weights, *matrix) - labels
        gradient = (
            np.bincount(feature_indices, errors[rows] * counts, n_features) + sparsity
        )
        gradient = np.append(gradient, [errors @ log_lengths, errors.sum()]) + 0.01 * (
            weights - prior
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        learning_rate = (
            0.2 * (1 - step / n_steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9)
        weights[:n_features], weights[-2] = weights[:n_features].clip(0), min(
            weights[-2], 0
        )
    return weights
