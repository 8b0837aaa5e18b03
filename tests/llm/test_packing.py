"""Tests for document tokenization and sequence packing."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm import tokens
from starmart.llm.jobs import TOKENIZER_FILENAME, resolve_tokenizer_path
from starmart.llm.linear_grouping import assign_bins, solve_configuration_lp
from starmart.llm.packing import assemble_sequences, pack_sequences
from starmart.llm.tokens import tokenize_documents
from tests.llm import plain
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

# Text fragments where splitting on word boundaries could change the token IDs.
EDGE_CASE_FRAGMENTS = [
    *" \n\x0b\x1c ́.,'!aZ7é中Σ",
    "'s",
    "'LL",
    "e.g.",
    "İ",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.mark.parametrize("tokenizer", [TOKENIZER_FILENAME, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, monkeypatch, tokenizer):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 1_000)
    path = resolve_tokenizer_path().replace(TOKENIZER_FILENAME, tokenizer)
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 20_000), "a " * 63, "a " * 64]
    texts += [f"{char} a{char}a. {char}{char}" for char in map(chr, range(0x600))]
    texts += ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=30)) for _ in range(600)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    encode = Tokenizer.from_file(path).encode
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = np.split(token_ids, range(64, len(token_ids), 64))
        expected += [
            (doc_id, i, 64 * i, len(piece), piece.tobytes())
            for i, piece in enumerate(pieces)
        ]
    assert_rows_equal(
        tokenize_documents(
            with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows)), path, 64
        ),
        expected,
    )


def test_packing_preserves_all_pieces_without_gaps_or_overflow(spark):
    rng = random.Random(0)
    lengths = [
        *(rng.randint(1, 100) for _ in range(2_000)),
        *[37] * 1_000,
        0,
        None,
        -1,
        101,
    ]
    rows = [
        (length, bytes([i % 256]) * max(length or 0, 0))
        for i, length in enumerate(lengths)
    ]
    input_df = with_conflicting_columns(
        create_df(spark, "length int, ids binary", rows)
    )
    packed_df = pack_sequences(input_df, 100, pieces_per_shard=900)

    sequences = defaultdict(list)
    for row in packed_df.orderBy("offset", "length").collect():
        sequences[row.sequence_id].append(row)
    assert_rows_equal(packed_df.filter("id = 'mine'").select("length", "ids"), rows)
    assert [row.length for row in sequences.pop(None)] == [None, -1, 101]
    assert len(sequences) <= 1.01 * plain.count_best_fit_bins(lengths[:-3], 100)
    for sequence_id, token_ids, offsets in assemble_sequences(packed_df).collect():
        pieces = sequences.pop(sequence_id)
        assert [*offsets, len(token_ids)] == list(
            accumulate((row.length for row in pieces), initial=0)
        )
        assert (
            token_ids == b"".join(row.ids for row in pieces) and len(token_ids) <= 100
        )
    assert not sequences


def test_packing_approximately_preserves_training_order(spark):
    docs_df = create_df(
        spark,
        f"{DOCUMENT_SCHEMA}, step int",
        [(i, generate_text(i, 5), -i) for i in range(600)],
    )
    pieces_df = tokenize_documents(
        docs_df, resolve_tokenizer_path(), 64, carry=["step"]
    )
    packed_rows = (
        pack_sequences(pieces_df, 64, order_col="step", pieces_per_shard=100)
        .orderBy("sequence_id")
        .collect()
    )
    assert len(packed_rows) == 600 and all(
        abs(599 - i - row.doc_id) < 150 for i, row in enumerate(packed_rows)
    )


def test_empty_input_returns_no_sequences(spark):
    assert pack_sequences(
        tokenize_documents(
            create_df(spark, DOCUMENT_SCHEMA, []), resolve_tokenizer_path()
        )
    ).isEmpty()


def test_configuration_lp_finds_optimum_missed_by_best_fit():
    sizes = np.array([23, 26, 27, 51])
    demand = np.array([120, 60, 60, 60])
    configurations, bin_counts = solve_configuration_lp(sizes, demand, 100)
    assert bin_counts @ configurations == pytest.approx(
        demand
    ) and bin_counts.sum() == pytest.approx(90)
    assert assign_bins(np.repeat(sizes, demand), 100, groups=5).max() + 1 == 90
    assert plain.count_best_fit_bins(np.repeat(sizes, demand), 100) == 110


@pytest.mark.parametrize("seed", range(12))
def test_bins_are_non_empty_and_within_capacity(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.choice([1, 10, 300, 2048]))
    lengths = np.minimum(
        rng.lognormal(np.log(capacity / 4), 1, rng.choice([1, 30, 3_000])).astype(int)
        + 1,
        capacity,
    )
    bin_loads = np.bincount(
        assign_bins(lengths, capacity, groups=int(rng.choice([1, 20, 200]))), lengths
    )
    assert 0 < bin_loads.min() and bin_loads.max() <= capacity
