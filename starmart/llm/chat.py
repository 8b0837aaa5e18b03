r"""Format conversations for training, with a loss mask over the text the model should learn.

A turn is ``<|im_start|>role\ntext<|im_end|>\n``. In roles and texts, every backslash and the pipe
in every ``<|`` is backslash-escaped, as are newlines in roles. This keeps special tokens out of
the content, and unescaping restores the original.

Formatting is vectorized over each batch of turns: offsets are computed from the segment lengths,
and headers and contents are scattered into one buffer that becomes the Arrow column.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    run_start_mask,
    lengths_to_offsets,
    chunk_slices,
    ranges,
    segment_sums,
)

TURN_START = "<|im_start|>"
ROLE_END = "\n"
TURN_END = "<|im_end|>\n"
ESCAPE = "\\"

_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}((?:[^\\\n]|\\.)*)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_BUFFER_BYTES, _DIGESTS_PER_BATCH = 2**20, 5_000
_PART_SCHEMA = "id long, section long, part long, n_turns long, text string, loss_spans array<struct<start: long, end: long>>"
_DIGEST_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def format_conversations(
    turns: DataFrame,
    *,
    learned_role: str = "assistant",
    turns_per_part: int = 1024,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Format rows of (conversation id, turn number, role, text) as training text.

    Returns the id, ``section``, ``part``, ``n_turns``, ``text`` and ``loss_spans``: the half-open
    code point ranges covering the escaped texts of ``learned_role``. A conversation produces one
    row unless it is very long. Turn numbers are bucketed into sections of width ``turns_per_part``,
    which are processed independently and split into parts of at most ``turns_per_part`` rows.

    Null roles and texts are treated as empty, and long texts are not truncated. Turns with a null
    number come last, in a null section. Ties are broken by role and text, and duplicate rows are
    kept. Rows with a null id form one conversation. Other columns are ignored, and empty input
    gives an empty result.
    """
    normalized = turns.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    ).withColumn("section", F.floor(F.col("turn") / turns_per_part))
    ordered = normalized.repartition("id", "section").sortWithinPartitions(
        "id", "turn", "role", "text"
    )
    parts = ordered.mapInArrow(
        partial(_format_batches, learned_role, turns_per_part), _PART_SCHEMA
    )
    return parts.withColumnRenamed("id", id_col)


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text back into its original (role, text) pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def compute_conversation_digests(
    formatted: DataFrame, *, id_col: str = "conv_id"
) -> DataFrame:
    """Compute checksums of formatted conversations, to verify them against the source before training.

    Returns one row per conversation with the id, ``n_turns``, ``turns_sha256`` (over each turn's role
    and text, each followed by a newline), ``loss_chars`` and ``loss_sha256`` (over all unescaped text
    in the loss spans) and ``formatted_chars``. Parts are hashed incrementally, one at a time.
    """

    def digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = (
            _compute_digest(conversation_id, group)
            for conversation_id, group in groupby(parts, itemgetter("id"))
        )
        while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=_DIGEST_SCHEMA)

    parts = formatted.select(
        F.col(id_col).alias("id"), "section", "part", "text", "loss_spans"
    )
    ordered = parts.repartition("id").sortWithinPartitions(
        "id", F.asc_nulls_last("section"), "part"
    )
    return ordered.mapInArrow(
        digest_batches, from_arrow_schema(_DIGEST_SCHEMA)
    ).withColumnRenamed("id", id_col)


def _compute_digest(conversation_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = sha256()
    loss_hash = sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        turns = parse_turns(part["text"])
        loss_text = "".join(
            unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    return (
        conversation_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _format_batches(
    learned_role: str, turns_per_part: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for turns, bounds, part_numbers in _iter_complete_parts(batches, turns_per_part):
        for chunk in chunk_slices(
            segment_sums(pc.binary_length(turns["text"]).to_numpy(), bounds),
            _BUFFER_BYTES,
        ):
            chunk_bounds = bounds[chunk.start : chunk.stop + 1]
            yield _assemble_parts(
                turns[chunk_bounds[0] : chunk_bounds[-1]],
                chunk_bounds - chunk_bounds[0],
                part_numbers[chunk],
                learned_role,
            )


def _iter_complete_parts(
    batches: Iterable[pa.RecordBatch], turns_per_part: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield sorted turns with part bounds and numbers. Each batch's last part is carried over to the next batch."""
    pending, pending_part_number = [], 0
    for batch in batches:
        turns = pa.concat_batches([*pending, batch])
        keys = [
            column
            for name in ("id", "section")
            for column in (turns[name].fill_null(0), turns[name].is_null())
        ]
        section_starts = np.flatnonzero(
            np.any(
                [run_start_mask(key.to_numpy(zero_copy_only=False)) for key in keys],
                axis=0,
            )
        )
        part_counts = -(-np.diff(section_starts, append=len(turns)) // turns_per_part)
        part_numbers = ranges(0, part_counts)
        part_starts = (
            np.repeat(section_starts, part_counts) + turns_per_part * part_numbers
        )
        part_numbers[: part_counts[0]] += pending_part_number
        yield turns, part_starts, part_numbers[:-1]
        pending = [turns[part_starts[-1] :]]
        pending_part_number = part_numbers[-1]
    for turns in pending:
        yield turns, np.array([0, len(turns)]), np.array([pending_part_number])


class _EscapedStrings:
    """The bytes of a string column, with their positions after escaping."""

    def __init__(self, strings: pa.Array, special_chars: str) -> None:
        self.data, self.offsets = to_byte_buffer(strings)
        follows_angle = np.append(False, self.data == ord("<"))
        follows_angle[self.offsets] = False
        needs_escape = np.isin(self.data, list(special_chars.encode())) | (
            follows_angle[:-1] & (self.data == ord("|"))
        )
        self.ends = lengths_to_offsets(needs_escape + 1)
        self.lengths = np.diff(self.ends[self.offsets])

    def scatter(self, buffer: np.ndarray, starts: np.ndarray) -> None:
        """Copy each string into ``buffer`` at its start offset, leaving a one-byte gap for each escape character."""
        shift = np.repeat(starts - self.ends[self.offsets[:-1]], np.diff(self.offsets))
        buffer[shift + self.ends[1:] - 1] = self.data


def _assemble_parts(
    turns: pa.RecordBatch,
    bounds: np.ndarray,
    part_numbers: np.ndarray,
    learned_role: str,
) -> pa.RecordBatch:
    roles = _EscapedStrings(turns["role"], ESCAPE + ROLE_END)
    texts = _EscapedStrings(turns["text"], ESCAPE)
    lengths = np.broadcast_arrays(
        len(TURN_START), roles.lengths, len(ROLE_END), texts.lengths, len(TURN_END)
    )
    offsets = lengths_to_offsets(np.column_stack(lengths).ravel())
    turn_start, role_start, role_end, text_start, text_end = (
        offsets[:-1].reshape(len(turns), -1).T
    )

    # Prefill with the escape character, so the gaps left by scatter() become escapes.
    buffer = np.full(offsets[-1], ord(ESCAPE), np.uint8)
    for starts, marker in (
        (turn_start, TURN_START),
        (role_end, ROLE_END),
        (text_end, TURN_END),
    ):
        buffer[starts[:, None] + np.arange(len(marker))] = np.frombuffer(
            marker.encode(), np.uint8
        )
    roles.scatter(buffer, role_start)
    texts.scatter(buffer, text_start)

    part_offsets = np.append(turn_start, len(buffer))[bounds]
    code_point_offsets = lengths_to_offsets(buffer & 0xC0 != 0x80)
    base = np.repeat(code_point_offsets[part_offsets[:-1]], np.diff(bounds))
    is_learned_role = pc.equal(turns["role"], learned_role).to_numpy(
        zero_copy_only=False
    )
    spans = [
        (code_point_offsets[byte_offsets] - base)[is_learned_role]
        for byte_offsets in (text_start, text_end)
    ]
    span_offsets = lengths_to_offsets(is_learned_role)[bounds].astype(np.int32)
    return pa.record_batch(
        {
            "id": turns["id"].take(bounds[:-1]),
            "section": turns["section"].take(bounds[:-1]),
            "part": part_numbers,
            "n_turns": np.diff(bounds),
            "text": from_byte_buffer(buffer, part_offsets).cast(pa.string()),
            "loss_spans": pa.ListArray.from_arrays(
                span_offsets, pa.StructArray.from_arrays(spans, ["start", "end"])
            ),
        }
    )
