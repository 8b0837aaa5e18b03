"""Tokenize documents with a given tokenizer and split the token ids into pieces."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from starmart.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    segment_sums,
)
from starmart.llm.words import is_whitespace, text_chunk_slices

# A pre-tokenizer that keeps only matches of this pattern drops whitespace and splits letters from punctuation.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_PUNCTUATION = ".,;:!?#$%&*"
# Latin, Greek and Cyrillic letters. No two of them compose under Unicode normalisation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
_PORTION_BYTES = 2**22
_CACHE_BYTES = 2**25
_WORDS_PER_CALL = 20_000


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    piece_length: int = 2048,
    eos_token_id: int = 0,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each row, append ``eos_token_id``, and split it into pieces of at most ``piece_length`` tokens.

    No other special tokens are added. ``tokenizer_path`` points to a ``tokenizers`` JSON file and
    is read only on the driver. Returns one row per piece with the document id, ``piece``
    (zero-based), ``start`` (token offset in the document), ``length`` and ``ids`` (packed as
    little-endian unsigned 32-bit integers). Columns listed in ``carry`` pass through to every piece.

    A null or empty text produces only ``eos_token_id``, and long texts are tokenized in full. Rows
    with null or duplicate ids are kept. Empty input gives an empty result.
    """
    if piece_length < 1:
        raise ValueError("piece_length must be at least 1")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_cls = (
        _CachedWordEncoder
        if _supports_wordwise_encoding(json.loads(definition))
        else _TextEncoder
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in text_chunk_slices(batch["text"], _PORTION_BYTES)
        ):
            encoder = encoder or encoder_cls(definition)
            token_ids, token_counts = encoder.encode(chunk["text"].fill_null(""))
            token_ids = np.insert(
                token_ids, np.cumsum(token_counts), eos_token_id
            ).astype("<u4")
            token_counts = token_counts + 1
            piece_counts = -(-token_counts // piece_length)
            doc_indices = lengths_to_segment_ids(piece_counts)
            piece_indices = ranges(0, piece_counts)
            lengths = np.minimum(
                token_counts[doc_indices] - piece_indices * piece_length, piece_length
            )
            packed_ids = from_byte_buffer(
                token_ids, 4 * lengths_to_offsets(lengths)
            ).cast(pa.binary())
            piece_columns = {
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * piece_length,
                "length": lengths,
                "ids": packed_ids,
            }
            yield pa.record_batch(
                {"document": chunk["document"].take(doc_indices), **piece_columns}
            )

    texts = docs.select(
        F.struct(id_col, *carry).alias("document"), F.col(text_col).alias("text")
    )
    piece_schema = StructType.fromDDL("piece int, start long, length long, ids binary")
    return texts.mapInArrow(
        tokenize_batches, StructType([texts.schema["document"], *piece_schema])
    ).select("document.*", *piece_schema.names)


def _supports_wordwise_encoding(definition: dict) -> bool:
    """Check whether splitting at whitespace, and between a letter and ``_PUNCTUATION``, preserves the token ids."""
    normalizer = definition["normalizer"] or {"normalizers": []}
    pre_tokenizer = definition["pre_tokenizer"] or {}
    expected_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    return (
        first_step == expected_split
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in remaining_steps
        )
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and not any(
            token.isalpha() or re.search(rf"[\s{_PUNCTUATION}]", token)
            for token in added_tokens
        )
    )


class _TextEncoder:
    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        ids_per_text = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids_per_text), np.uint32), np.array(
            [len(ids) for ids in ids_per_text]
        )


class _CachedWordEncoder(_TextEncoder):
    """An encoder that produces the same token ids several times faster by using a per-task word cache."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self.words = pa.array([], pa.large_binary())
        self.ids = pa.array([], pa.large_list(pa.uint32()))
        self.model, normalizer = self.tokenizer.model, self.tokenizer.normalizer
        normalized = map(normalizer.normalize_str if normalizer else str, _LETTERS)
        pre_tokenized = zip(
            _LETTERS, map(self.tokenizer.pre_tokenizer.pre_tokenize_str, normalized)
        )
        # Map each letter to its normalised, pre-tokenized form. A run of these letters is never
        # split by the pre-tokenizer, so it can be passed directly to the model.
        self.spelling = {
            ord(letter): pre_tokens[0][0]
            for letter, pre_tokens in pre_tokenized
            if len(pre_tokens) == 1
        }
        self.is_plain = re.compile(f"[{''.join(map(chr, self.spelling))}]+").fullmatch

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.words.nbytes + self.ids.nbytes > _CACHE_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            self.words, self.ids = (
                self.words[: len(self.ids) // 2],
                self.ids[: len(self.ids) // 2],
            )
        words, word_offsets = _split_texts(texts)
        num_cached = len(self.words)
        encoded = pa.concat_arrays([self.words, words]).dictionary_encode()
        self.words = encoded.dictionary
        uncached_batches = (
            self.words.slice(start, _WORDS_PER_CALL)
            for start in range(num_cached, len(self.words), _WORDS_PER_CALL)
        )
        self.ids = pa.concat_arrays([self.ids, *map(self._look_up, uncached_batches)])
        ids_per_word = self.ids.take(encoded.indices[num_cached:])
        return ids_per_word.flatten().to_numpy(), segment_sums(
            pc.list_value_length(ids_per_word).to_numpy(), word_offsets
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        return pa.array(
            map(self._ids_of, words.cast(pa.string()).to_numpy(zero_copy_only=False)),
            self.ids.type,
        )

    def _ids_of(self, word: str) -> list[int]:
        if self.is_plain(word):
            return [
                token.id for token in self.model.tokenize(word.translate(self.spelling))
            ]
        return self.tokenizer.encode(word, add_special_tokens=False).ids


def _split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the flattened words and each text's offset into them."""
    data, offsets = to_byte_buffer(texts)
    is_space = is_whitespace(data)
    is_word_start = np.append(True, is_space)
    split_candidates = 1 + np.flatnonzero(
        (data[:-1] >= ord("a")) & (data[:-1] <= ord("z")) & (data[1:] < ord("A"))
    )
    is_word_start[split_candidates] |= np.isin(
        data[split_candidates], list(_PUNCTUATION.encode())
    )
    is_word_start[offsets] = True
    is_word_start = is_word_start[:-1] & ~is_space
    word_bytes = data[~is_space]
    words = from_byte_buffer(
        word_bytes, np.append(np.flatnonzero(is_word_start[~is_space]), len(word_bytes))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)
