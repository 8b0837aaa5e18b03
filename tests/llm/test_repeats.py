"""Tests for word-level and byte-level substring deduplication."""

import os
import tempfile
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import minimisers, repeated_bytes, repeated_windows
from starmart.llm.induced_sort import SENTINEL, sort_suffixes
from starmart.llm.repeated_bytes import remove_repeated_bytes
from starmart.llm.repeated_windows import remove_repeated_windows
from starmart.llm.spill import ScratchSpace, SpillQueue
from starmart.llm.words import Words, ngram_hashes
from tests.llm import plain
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    create_df,
    generate_text,
    generate_texts_with_duplicates,
    create_dirty_documents,
)
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    ("window", "largest_bucket"), [(35, 6), (35, 0.001), (9, 6), (1, 6)]
)
def test_remove_repeated_windows_matches_brute_force(
    spark, monkeypatch, window, largest_bucket
):
    monkeypatch.setattr(repeated_windows, "_LARGEST_BUCKET", largest_bucket)
    texts = generate_texts_with_duplicates()
    expected = plain.flag_duplicate_words(texts, window)
    rows = remove_repeated_windows(
        create_dirty_documents(spark, texts), window
    ).collect()

    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text = texts[row.doc_id]
        flags = expected[row.doc_id]
        assert (row.n_words, row.n_removed, row.removed_spans) == (
            len(flags),
            sum(flags),
            plain.flags_to_spans(flags),
        )
        assert plain.split_words(row.text) == plain.drop_flagged(
            plain.split_words(text), flags
        )
        assert any(flags) or row.text == text
        assert row["id"] == row["spans"] == row["a.b"] == "mine"


def test_span_removal_preserves_whitespace_of_remaining_words(spark):
    docs_df = create_df(
        spark,
        "key int, body string",
        [(1, " keep\ta b\nc  this\n"), (2, "and a\tb c"), (3, "a b c")],
    )
    result_df = remove_repeated_windows(docs_df, 3, id_col="key", text_col="body")
    assert_rows_equal(
        result_df.select("key", "body"), [(1, " keep\tthis\n"), (2, "and "), (3, "")]
    )


@pytest.mark.parametrize(
    ("length", "memory_bytes"), [(50, 2**23), (50, 2**13), (5, 2**18)]
)
def test_remove_repeated_bytes_matches_brute_force(spark, length, memory_bytes):
    texts = generate_texts_with_duplicates()
    expected = plain.flag_duplicate_bytes(texts, length)
    rows = remove_repeated_bytes(
        create_dirty_documents(spark, texts), length, memory_bytes=memory_bytes
    ).collect()

    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert row.removed_spans == plain.flags_to_spans(expected[row.doc_id])
        assert row.kept_bytes == bytes(
            plain.drop_flagged((texts[row.doc_id] or "").encode(), expected[row.doc_id])
        )
        assert row.text == texts[row.doc_id] and row["start"] == "mine"


@pytest.mark.parametrize("operator", [remove_repeated_windows, remove_repeated_bytes])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_empty_or_null_input_is_unchanged(spark, operator, rows):
    assert_rows_equal(
        operator(create_df(spark, DOCUMENT_SCHEMA, rows))
        .filter("size(removed_spans) = 0")
        .select("doc_id", "text"),
        rows,
    )


def test_remote_shared_directory_requires_spill_dir(spark):
    with mock.patch.object(
        repeated_bytes, "shared_folder", return_value="hdfs://nn/shared"
    ):
        with pytest.raises(ValueError, match="pass spill_dir"):
            remove_repeated_bytes(create_df(spark, DOCUMENT_SCHEMA, []))


def test_shared_boilerplate_does_not_skew_buckets(spark, monkeypatch):
    texts = [
        f"{generate_text(i, 40)} {generate_text(0, 30)} {generate_text(i + 999, 40)}"
        for i in range(1, 600)
    ]
    monkeypatch.setattr(minimisers, "_SAMPLE_SHARE", 0.1)
    docs_df = create_df(spark, "id long, text string", enumerate(texts))
    partitioner = minimisers.build_partitioner(
        docs_df,
        lambda batch: ngram_hashes(Words(batch).hashes(), 4),
        bucket_bytes=10_000,
    )

    words = Words(pa.array(texts))
    bucket_sizes = np.bincount(
        partitioner.runs(ngram_hashes(words.hashes(), 4), words.offsets, 35, 4).bucket
    )
    assert bucket_sizes.max() < 2 * bucket_sizes.mean()


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(st.tuples(st.text("ab\0é", max_size=25), st.integers(1, 4)), max_size=6),
    st.sampled_from([1, 4, 50]),
    st.sampled_from([512, 2**12, 2**20]),
)
def test_induced_sort_builds_suffix_and_lcp_arrays(repeats, max_lcp, memory_bytes):
    strings = [text.encode() * count for text, count in repeats]
    symbols, suffixes = [], []
    for string in strings:
        suffixes += [
            (string[offset:], len(symbols) + offset) for offset in range(len(string))
        ]
        symbols += [*(byte + 1 for byte in string), SENTINEL]
    suffixes.sort(reverse=True)
    prev_suffixes = [b"", *(suffix for suffix, _ in suffixes)]
    expected = [
        (pos, min(len(os.path.commonprefix([suffix, prev])), max_lcp))
        for (suffix, pos), prev in zip(suffixes, prev_suffixes)
    ]

    with ScratchSpace(tempfile.gettempdir(), memory_bytes) as scratch:
        batches = sort_suffixes(np.array(symbols, np.uint16), max_lcp, scratch)
        assert [pair for batch in batches for pair in zip(*batch)] == expected


def test_spill_queue_preserves_order_and_cleans_up_files(tmp_path):
    with ScratchSpace(str(tmp_path), memory_bytes=256) as scratch:
        queue = SpillQueue(scratch, np.arange(4), np.int32)
        with mock.patch.object(scratch, "file", wraps=scratch.file) as file_spy:
            for i in range(100):
                queue.push(np.arange(3), np.full(3, i))
        drained = np.hstack([batch for batch, _ in queue.drain()])
    assert file_spy.called and not list(tmp_path.iterdir())
    assert drained.T.tolist() == [[key, i] for key in range(3) for i in range(100)]
