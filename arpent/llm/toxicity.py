"""Toxicity classification using compression distance.

Each window of a text is compressed with two Zstandard dictionaries, one for toxic and one for non-toxic
text. A window is *flagged* if the toxic dictionary saves at least a threshold number of bytes. The score is
based on the passage with the highest fraction of flagged windows, so long clean text does not dilute it.

The dictionaries are trained on a bounded sample. The byte threshold and the mapping from flagged fraction
to probability are then calibrated on all labelled documents, collecting only a histogram to the driver.
Scoring requires no shuffle.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from arpent.llm.arrays import (
    logistic,
    matrix_to_lists,
    lengths_to_row_indices,
    text_bytes,
)
from arpent.llm.bloom import BloomFilter
from arpent.llm.dictionaries import DictionaryPair, count_words, train_dictionaries
from arpent.llm.labelled import SampleLimits, binary_labels, collect_sample, draw_sample
from arpent.llm.tasks import (
    make_arrow_udf,
    select_texts_with_id,
    map_batches,
    text_or_empty,
    unique_column_name,
)
from arpent.plans.stages import spread

# Consecutive windows per passage (about 5,000 bytes). A shorter text is treated as a single passage.
PASSAGE_WINDOWS = 96

_SAVING_THRESHOLDS = (1, 2, 3, 4)
_QUANTIZATION_LEVELS = 1024
_RIDGE_PENALTY = 1e-3


class ToxicityModel(NamedTuple):
    """Logistic model with log odds ``intercept + slope * evidence``, using ``least_saving`` as the byte threshold."""

    dictionaries: DictionaryPair
    least_saving: int
    slope: float
    intercept: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        evidence = _compute_evidence(self.dictionaries, texts, (self.least_saving,))[
            :, 0
        ]
        return pa.array(logistic(self.intercept + self.slope * evidence))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Train the dictionaries on a sample capped by ``limits``, then calibrate on all labelled documents.

    Null labels and labels with no matching document are ignored. Ties go to the lowest threshold.
    If there are no toxic examples, the model scores every text as 0.
    """
    valid_labels = binary_labels(labels, id_col, label_col)
    dictionaries = _train_dictionaries(
        draw_sample(docs, valid_labels, id_col, text_col, limits)
    )
    if dictionaries is None:
        return ToxicityModel(train_dictionaries([], count_words([])), 1, 0.0, -np.inf)

    labelled_id_filter = BloomFilter.of_keys(valid_labels, col("id"))
    texts, _ = labelled_id_filter.split(
        spread(select_texts_with_id(docs, id_col, text_col)), col("id")
    )
    evidence_udf = make_arrow_udf(
        docs.sparkSession,
        partial(_compute_quantized_evidence, dictionaries),
        "array<bigint>",
    )
    labelled_evidence = texts.select("id", evidence_udf("text").alias("levels")).join(
        valid_labels, "id"
    )
    evidence_by_threshold = labelled_evidence.select(
        "label", posexplode("levels").alias("tried", "level")
    )
    histogram = evidence_by_threshold.groupBy("tried", "level", "label")
    threshold_index, level, label, count = np.array(
        sorted(histogram.count().collect())
    ).T

    fits = [
        _fit_platt_scaling(
            level / _QUANTIZATION_LEVELS, label, count * (threshold_index == i)
        )
        for i in range(len(_SAVING_THRESHOLDS))
    ]
    best_index = int(np.argmin([loss for loss, _, _ in fits]))
    return ToxicityModel(
        dictionaries, _SAVING_THRESHOLDS[best_index], *fits[best_index][1:]
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add each document's toxicity probability. Null and empty texts score as having no flagged windows."""
    score_udf = make_arrow_udf(docs.sparkSession, model.probabilities, "double")
    return spread(docs).withColumn(score_col, score_udf(text_or_empty(text_col)))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text_col: str = "text"
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all input columns."""
    score_col = unique_column_name(docs, "score")
    return (
        score_toxicity(docs, model, text_col, score_col)
        .where(col(score_col) < threshold)
        .drop(score_col)
    )


def _train_dictionaries(sample: DataFrame) -> DictionaryPair | None:
    """Train on deduplicated texts. For non-toxic texts, the vast majority, only word counts are collected."""
    deduplicated = sample.groupBy("label", "text").agg(F.min("id").alias("id"))
    toxic_texts, _ = collect_sample(deduplicated.where(col("label") == 1))
    if not len(toxic_texts):
        return None
    partial_counts = map_batches(
        deduplicated.where(col("label") == 0),
        _count_batch_words,
        "word binary, n_texts bigint",
    )
    nontoxic_word_counts = (
        partial_counts.groupBy("word").agg(F.sum("n_texts").alias("n_texts")).toArrow()
    )
    return train_dictionaries(
        toxic_texts.cast("binary").to_pylist(), nontoxic_word_counts
    )


def _count_batch_words(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    return count_words(batch["text"].cast("binary").to_pylist()).to_batches()


def _compute_evidence(
    dictionaries: DictionaryPair, texts: pa.Array, thresholds: tuple[int, ...]
) -> np.ndarray:
    """Return the square root of the highest flagged fraction in any passage, per text and threshold.

    A pseudocount of two unflagged windows down-weights very short texts.
    """
    savings = dictionaries.savings(text_bytes(texts))
    cumulative_flagged = np.pad(
        np.cumsum(savings.values[:, None] >= thresholds, axis=0), [(1, 0), (0, 0)]
    )
    passage_ends = np.minimum(
        np.arange(len(savings.values)) + PASSAGE_WINDOWS,
        savings.offsets[lengths_to_row_indices(savings.lengths) + 1],
    )
    max_flagged = np.maximum.reduceat(
        cumulative_flagged[passage_ends] - cumulative_flagged[:-1], savings.offsets[:-1]
    )
    return np.sqrt(
        max_flagged / (np.minimum(savings.lengths, PASSAGE_WINDOWS)[:, None] + 2)
    )


def _compute_quantized_evidence(
    dictionaries: DictionaryPair, texts: pa.Array
) -> pa.Array:
    return matrix_to_lists(
        np.rint(
            _QUANTIZATION_LEVELS
            * _compute_evidence(dictionaries, texts, _SAVING_THRESHOLDS)
        ).astype(np.int64)
    )


def _fit_platt_scaling(
    evidence: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float, float]:
    """Fit Platt scaling on smoothed labels using Newton's method, and return the loss, slope and intercept."""
    n_toxic = counts @ labels
    n_nontoxic = counts @ (1 - labels)
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_nontoxic + 2))
    features, weights = np.column_stack([evidence, np.ones(len(evidence))]), np.zeros(2)

    def compute_loss(coefs: np.ndarray) -> float:
        return (
            counts @ (np.logaddexp(0, features @ coefs) - targets * (features @ coefs))
            + _RIDGE_PENALTY * coefs @ coefs / 2
        )

    for _ in range(50):
        probabilities = logistic(features @ weights)
        hessian = (
            features.T * counts * probabilities * (1 - probabilities)
        ) @ features + _RIDGE_PENALTY * np.eye(2)
        step = np.linalg.solve(
            hessian,
            features.T @ (counts * (probabilities - targets))
            + _RIDGE_PENALTY * weights,
        )
        weights = min(
            (weights - step / 4**n_backtracks for n_backtracks in range(4)),
            key=compute_loss,
        )
    return float(compute_loss(weights)), *weights.tolist()
