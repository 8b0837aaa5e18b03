"""A quality classifier trained on trusted (positive) and unlabelled documents, with no negative examples.

Unlabelled text is a mixture of positives and negatives. Given the positive class prior, the loss on
the negatives is the unlabelled loss minus the prior times the loss on the trusted documents. This
estimate is unbiased, and is kept non-negative as in Kiryo et al., "Positive-unlabeled
learning with non-negative risk estimator" (2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import run_start_mask, lengths_to_segment_ids
from starmart.llm.frames import collect_sample, deterministic_uniform, downsample
from starmart.llm.learning import Adam, sigmoid
from starmart.llm.words import Words, ngram_hashes, text_chunk_slices

# The fraction of a text's bytes in each class is a feature. All other bytes count as lower-case letters.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"'\"()-",
    b"#$%&*+=@^_`~",
    b"|/\\<>[]{}",
    b"\t\n\r",
)
_LONG_WORD_BYTES = 24
# Smooth the fractions with this many extra ordinary words, so that one unusual word cannot dominate a short text.
_PRIOR_WORDS, _BYTES_PER_WORD = 8, 6
_WEIGHT_DECAY = 1e-4


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of language-independent features per text. The first is 0 only if the text has no words."""
    return np.concatenate(
        [_compute_features(Words(texts[rows])) for rows in text_chunk_slices(texts)]
    )


def _compute_features(words: Words) -> np.ndarray:
    num_texts = len(words.counts)
    text_bytes = np.diff(words.byte_offsets)
    text_ids = lengths_to_segment_ids(words.counts)
    word_lengths = words.ends - words.starts
    hashes = words.hashes()

    def word_fraction(matched_text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(matched_text_ids, minlength=num_texts) / (
            words.counts + _PRIOR_WORDS
        )

    def duplicate_ngram_fraction(n: int) -> np.ndarray:
        gram_hashes = ngram_hashes(hashes, n)
        valid_idx = np.flatnonzero(text_ids[: len(gram_hashes)] == text_ids[n - 1 :])
        keys = np.sort(
            text_ids[valid_idx] << 40
            | (gram_hashes[valid_idx] >> np.uint64(24)).view(np.int64)
        )
        return word_fraction(keys[~run_start_mask(keys)] >> 40)

    histogram = np.bincount(
        lengths_to_segment_ids(text_bytes) * 256 + words.data, minlength=num_texts * 256
    ).reshape(num_texts, 256)
    fractions = [
        *(
            histogram[:, list(byte_class)].sum(axis=1)
            / (text_bytes + _PRIOR_WORDS * _BYTES_PER_WORD)
            for byte_class in _BYTE_CLASSES
        ),
        word_fraction(text_ids[word_lengths == 1]),
        word_fraction(text_ids[word_lengths >= _LONG_WORD_BYTES]),
        word_fraction(text_ids[~run_start_mask(hashes) & ~run_start_mask(text_ids)]),
        duplicate_ngram_fraction(2),
        duplicate_ngram_fraction(5),
    ]
    return np.column_stack([np.log1p(words.counts), *fractions])


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on standardised features. ``prior`` is the positive class prior used in training."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, texts: pa.Array) -> pa.Array:
        features = extract_text_features(texts)
        logits = _build_design_matrix(features, self.centre, self.spread) @ self.weights
        return pa.array(np.where(features[:, 0] > 0, sigmoid(logits), 0.0))


def train_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    prior: float | None = None,
    sample_documents: int = 20_000,
    steps: int = 400,
) -> QualityModel:
    """Train a quality model using the ids in ``trusted`` as positives and all ``docs`` as unlabelled data.

    The model is fitted on the features of at most ``sample_documents`` full texts from each set.
    ``prior``, the fraction of good documents, is estimated if not provided. Texts with no words are
    ignored. If no trusted text remains, the model predicts a constant 0.5.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    trusted_ids = trusted.select(F.col(id_col).alias("id")).join(
        texts, "id", "left_semi"
    )
    # Broadcast at most ``sample_documents`` ids to avoid shuffling the texts.
    sampled_ids = F.broadcast(
        downsample(trusted_ids, sample_documents)
        .orderBy(deterministic_uniform("id"))
        .limit(sample_documents)
    )
    positives = _sample_features(
        texts.join(sampled_ids, "id", "left_semi"), sample_documents
    )
    unlabelled = _sample_features(downsample(texts, sample_documents), sample_documents)
    num_features = unlabelled.shape[1]
    if not len(positives) or not len(unlabelled):
        return QualityModel(
            np.zeros(num_features),
            np.ones(num_features),
            np.zeros(num_features + 1),
            0.5,
        )
    mean = unlabelled.mean(axis=0)
    std = unlabelled.std(axis=0) + 0.01
    positives = _build_design_matrix(positives, mean, std)
    unlabelled = _build_design_matrix(unlabelled, mean, std)
    if prior is None:
        prior = estimate_prior(positives, unlabelled, steps)
    return QualityModel(
        mean, std, minimise_risk(positives, unlabelled, prior, steps), prior
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.3,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, otherwise 0).

    Scoring uses only the text column, without truncation. Texts that are null or have no words score
    0. The two columns overwrite input columns of the same names. All rows and other columns pass
    through, so duplicate rows get identical results and empty input gives an empty result.
    """
    score = F.arrow_udf(lambda texts: model.score(texts), "double")(text_col)
    return docs.withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int
) -> np.ndarray:
    """Return the weights that minimise the non-negative risk under the sigmoid loss."""
    weights = np.zeros(positives.shape[1])
    optimiser = Adam([weights], rate=0.1, steps=steps)

    def mean_score_and_grad(features: np.ndarray) -> tuple[float, np.ndarray]:
        scores = sigmoid(features @ weights)
        return scores.mean(), (scores * (1 - scores)) @ features / len(features)

    for _ in range(steps):
        (positive_score, positive_grad), (unlabelled_score, unlabelled_grad) = (
            mean_score_and_grad(positives),
            mean_score_and_grad(unlabelled),
        )
        negative_grad = unlabelled_grad - prior * positive_grad
        # A negative-class risk below zero indicates overfitting, so take a gradient ascent step on it instead.
        gradient = (
            negative_grad - prior * positive_grad
            if unlabelled_score >= prior * positive_score
            else -negative_grad
        )
        optimiser.step([gradient + _WEIGHT_DECAY * weights])
    return weights


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray, steps: int) -> float:
    """Estimate the fraction of positives in the unlabelled data by best-bin estimation (Garg et al., 2021).

    For a score threshold that no negative reaches, the prior is the ratio of the unlabelled and positive
    fractions above it. The threshold is chosen to minimise an upper confidence bound on that ratio.
    """
    weights = minimise_risk(positives, unlabelled, 0.5, steps)
    thresholds = np.sort(positives @ weights)
    unlabelled_scores = np.sort(unlabelled @ weights)
    positives_above, unlabelled_above = (
        1 - np.searchsorted(scores, thresholds) / len(scores)
        for scores in (thresholds, unlabelled_scores)
    )
    confidence_margin = np.sqrt(2 / len(thresholds)) + np.sqrt(
        2 / len(unlabelled_scores)
    )
    best_idx = np.argmin((unlabelled_above + confidence_margin) / positives_above)
    return float(
        np.clip(unlabelled_above[best_idx] / positives_above[best_idx], 0.01, 1)
    )


def _build_design_matrix(
    features: np.ndarray, mean: np.ndarray, std: np.ndarray
) -> np.ndarray:
    return np.column_stack([(features - mean) / std, np.ones(len(features))])


def _sample_features(texts: DataFrame, sample_size: int) -> np.ndarray:
    features_udf = F.arrow_udf(
        lambda batch: pa.array(list(extract_text_features(batch))), "array<double>"
    )
    values = (
        collect_sample(texts, features_udf("text"), sample_size).flatten().to_numpy()
    )
    features = values.reshape(-1, extract_text_features(pa.array([""])).shape[1])
    return features[features[:, 0] > 0]
