"""Brute-force reference implementations of the corpus operators, using plain Python values."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby

import numpy as np


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def digest(data: bytes) -> str:
    return sha256(data).hexdigest()


def flags_to_spans(flags) -> list[tuple[int, int]]:
    spans, end = [], 0
    for flag, run in groupby(flags):
        start, end = end, end + len(list(run))
        spans += [(start, end)] if flag else []
    return spans


def flag_duplicate_words(texts: dict, window_size: int) -> dict[int, bytearray]:
    """Flag each word that falls in a window occurring more than once in the corpus."""

    def get_windows(text):
        words = split_words(text)
        return [
            b" ".join(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    counts = Counter(window for text in texts.values() for window in get_windows(text))
    flags = {}
    for doc_id, text in texts.items():
        flags[doc_id] = bytearray(len(split_words(text)))
        for start, window in enumerate(get_windows(text)):
            if counts[window] > 1:
                flags[doc_id][start : start + window_size] = b"\1" * window_size
    return flags


def flag_duplicate_bytes(texts: dict, length: int) -> dict[int, bytearray]:
    """Flag each byte in a ``length``-byte substring that also occurs in a document with a smaller id."""
    seen, flags = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        substrings = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        flags[doc_id] = bytearray(len(data))
        for start, substring in enumerate(substrings):
            if substring in seen:
                flags[doc_id][start : start + length] = b"\1" * length
        seen.update(substrings)
    return flags


def drop_flagged(items, flags) -> list:
    return [item for item, flag in zip(items, flags, strict=True) if not flag]


def find_near_duplicates(
    texts: dict, shingle_size: int, threshold_pct: int = 80
) -> list[tuple]:
    """Return (id, shingle count, component, kept), using the Jaccard similarity of all pairs sharing a shingle."""
    inverted_index = defaultdict(list)
    shingle_counts = {}
    edges = []
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles = {
            b" ".join(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        shingle_counts[doc_id] = len(shingles)
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= threshold_pct * (
                shingle_counts[doc_id] + shingle_counts[other_id] - overlap
            ):
                edges.append((doc_id, other_id))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    component_ids = {doc_id: doc_id for doc_id in texts} | components(edges)
    return [
        (
            doc_id,
            shingle_counts[doc_id],
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in texts
    ]


def components(edges) -> dict[int, int]:
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def count_best_fit_bins(lengths, capacity: int) -> int:
    """Return the number of bins used by best-fit decreasing bin packing."""
    free_spaces = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (space for space in free_spaces if space >= length), default=None
        )
        if best_fit is not None:
            free_spaces.remove(best_fit)
        free_spaces.append((capacity if best_fit is None else best_fit) - length)
    return len(free_spaces)


def brute_force_top_k(vectors: dict, query_ids, k: int, score_fn) -> list[tuple]:
    """Score every pair and return each query's top ``k`` as (query id, rank, vector id, score)."""
    results = []
    for query_id in query_ids:
        ranked = sorted(
            (-score_fn(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def integer_product(left, right) -> int:
    return sum(
        int(256 * a // 1) * int(256 * b // 1) for a, b in zip(left, right, strict=True)
    )


def cosine(left, right) -> float:
    left, right = np.array(left), np.array(right)
    return float(
        (left * right).sum()
        / (np.sqrt((left * left).sum()) * np.sqrt((right * right).sum()))
    )
