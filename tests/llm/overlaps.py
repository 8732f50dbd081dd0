"""Reference implementation of exact pairwise Jaccard similarity, using shared shingle counts instead of signatures."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

from tests.llm.corpora import split_words


def build_shingle_sets(
    rows: Iterable[tuple[int, str | None]], length: int
) -> dict[int, set[bytes]]:
    sets = {}
    for doc_id, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        sets[doc_id] = {
            b" ".join(words[i : i + length])
            for i in range(max(len(words) - length + 1, bool(words)))
        }
    return sets


def find_similar_pairs(
    shingle_sets: dict[int, set[bytes]], min_percent: int
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(id, id, similarity)`` for each pair whose Jaccard similarity is at least ``min_percent`` percent."""
    doc_freq = Counter(chain.from_iterable(shingle_sets.values()))
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        posting_lists = [
            inverted_index[shingle] for shingle in shingles if doc_freq[shingle] > 1
        ]
        for other_id, intersection_size in Counter(
            chain.from_iterable(posting_lists)
        ).items():
            union_size = len(shingles) + len(shingle_sets[other_id]) - intersection_size
            if 100 * intersection_size >= min_percent * union_size:
                yield other_id, doc_id, intersection_size / union_size
        for postings in posting_lists:
            postings.append(doc_id)


def find_connected_components(
    ids: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component."""
    labels = {node: node for node in ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
