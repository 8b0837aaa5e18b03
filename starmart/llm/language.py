"""Language identification with a bidirectional GRU over UTF-8 bytes.

The network processes a text in consecutive segments and predicts language probabilities for each
byte. Document probabilities are the mean over all its bytes. Inference requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import to_byte_buffer, lengths_to_segment_ids, ranges
from starmart.llm.frames import deterministic_uniform, with_struct_fields
from starmart.llm.gru import PADDING_ID, ByteTagger
from starmart.llm.learning import Adam

UNDETERMINED = "und"
SEGMENT_BYTES = 64
MAX_LANGUAGES = 1_000

_SEGMENTS_PER_DOCUMENT = 8
_TRAINING_BATCH, _PREDICTION_BATCH = 128, 1024
_PREDICTION_FIELDS = {"lang_pred": "string", "score": "double", "byte_share": "double"}


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteTagger

    def pooled(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text and language, return the mean byte probability and the fraction of bytes with that label."""
        data, offsets = to_byte_buffer(texts)
        segment_counts = -(-np.diff(offsets) // SEGMENT_BYTES)
        text_idx = lengths_to_segment_ids(segment_counts)
        starts = offsets[text_idx] + SEGMENT_BYTES * ranges(0, segment_counts)
        totals = np.zeros((2, len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _PREDICTION_BATCH):
            batch = slice(batch_start, batch_start + _PREDICTION_BATCH)
            probs = self.network.probabilities(
                _extract_padded_segments(
                    data, starts[batch], offsets[text_idx[batch] + 1]
                )
            )
            labels = (probs == probs.max(axis=0)) & (probs > 0)
            np.add.at(totals[0], text_idx[batch], probs.sum(axis=1).T)
            np.add.at(totals[1], text_idx[batch], labels.sum(axis=1, dtype=np.int16).T)
        return tuple(totals / np.maximum(np.diff(offsets), 1)[:, None])

    def predict(self, texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        # Prepend a column of zeros for UNDETERMINED, which argmax selects when no bytes were scored.
        pooled = self.pooled(
            pc.if_else(pc.and_(has_letter, bool(self.languages)), texts, None)
        )
        probs, byte_shares = (np.pad(values, ((0, 0), (1, 0))) for values in pooled)
        row_idx = np.arange(len(texts))
        best_idx = probs.argmax(axis=1)
        languages = pa.array((UNDETERMINED, *self.languages)).take(best_idx)
        return pa.StructArray.from_arrays(
            [
                languages,
                probs[row_idx, best_idx].clip(0, 1),
                byte_shares[row_idx, best_idx],
            ],
            list(_PREDICTION_FIELDS),
        )


def train_language_model(
    labelled_df: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_documents: int = 8_000,
    hidden_size: int = 12,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Fit the network by backpropagation through time on a sample of the labelled texts.

    The sample has at most ``sample_documents`` distinct texts, balanced across languages, with eight
    segments at pseudorandom offsets in each. It depends only on the row values and ``seed``. Rows with a
    null language or a null or empty text are ignored; if no rows remain, the model has no languages.
    """
    df = labelled_df.select(
        F.col(lang_col).cast("string").alias("lang"),
        F.col(text_col).cast("binary").alias("text"),
    )
    sample = _sample_segments(df.filter("lang IS NOT NULL"), sample_documents, seed)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = to_byte_buffer(sample["segment"])

    rng = np.random.default_rng(seed)
    network = ByteTagger(len(languages), hidden_size, rng)
    optimiser = Adam(network.weights, rate=0.05, steps=steps)
    sampling_probs = 1 / (len(languages) * np.bincount(labels)[labels])
    for _ in range(steps if len(languages) > 1 else 0):
        batch = rng.choice(len(labels), _TRAINING_BATCH, p=sampling_probs)
        # Randomly truncate some segments, since a text can end anywhere in its last segment.
        ends = np.minimum(
            offsets[batch + 1],
            offsets[batch] + rng.integers(1, 6 * SEGMENT_BYTES, len(batch)),
        )
        optimiser.step(
            network.gradients(
                _extract_padded_segments(data, offsets[batch], ends), labels[batch]
            )
        )
    return LanguageModel(tuple(languages), network)


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and ``byte_share``, the fraction of bytes with that label.

    Only the text column is read, without truncation. A text that is null or has no letters is labelled
    ``und`` with zero scores, as is every text if the model has no languages. Ties go to the language
    that sorts first. The three columns replace input columns with the same names. All rows and other
    columns pass through, so duplicate rows get identical results and an empty input stays empty.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _PREDICTION_FIELDS.items()
    )
    return with_struct_fields(
        docs_df,
        F.arrow_udf(lambda texts: model.predict(texts), schema)(text_col),
        _PREDICTION_FIELDS,
    )


def _extract_padded_segments(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(SEGMENT_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(PADDING_ID)
    )


def _sample_segments(df: DataFrame, sample_size: int, seed: int) -> pa.Table:
    lang_counts = df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    languages = F.lit([row["lang"] for row in lang_counts]).cast("array<string>")
    doc_count = F.map_from_arrays(
        languages, F.lit([row["count"] for row in lang_counts]).cast("array<long>")
    )[F.col("lang")]
    # A uniform hash scaled by the language's document count approximates the document's rank in that language.
    ranked_df = df.withColumn(
        "rank", deterministic_uniform("text", F.lit(seed)) * doc_count
    ).filter("octet_length(text) > 0")
    start_expr = f"1 + pmod(xxhash64(rank, no), greatest(octet_length(text) - {SEGMENT_BYTES - 1}, 1))"
    segments_expr = f"transform(sequence(1, {_SEGMENTS_PER_DOCUMENT}), no -> substring(text, {start_expr}, {SEGMENT_BYTES}))"
    candidates_df = ranked_df.filter(
        F.col("rank") * len(lang_counts) < sample_size
    ).selectExpr("rank", "lang", f"{segments_expr} AS segments")
    sample_df = candidates_df.distinct().orderBy("rank", "lang").limit(sample_size)
    return sample_df.selectExpr("lang", "explode(segments) AS segment").toArrow()
