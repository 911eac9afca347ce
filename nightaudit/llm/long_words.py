"""Sequential Viterbi segmentation for words that are too long for the batched implementation in ``lattice``.

In a batch, such a word would be the only active one in nearly every step and incur the overhead of several array
operations per edge. It cannot be segmented in chunks either: in a run of one repeated character, every piece boundary
can depend on where the run begins or ends. This module selects the same edges by the same rules, in a single pass
over the whole word.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from nightaudit.llm.lattice import UNKNOWN_PENALTY
from nightaudit.llm.piece_model import PieceModel

# The (size, score) of each incoming edge at one position, shortest first.
Edges = Sequence[tuple[int, float]]


class _Symbol(NamedTuple):
    size: int
    score: float
    bar: float


def segment_long_words(words: Sequence[bytes], model: PieceModel) -> list[list[int]]:
    """Return the token ids for each normalised word."""
    if not words:
        return []
    piece_ids = {text: piece_id for text, piece_id, _ in model.pieces}
    scores = {text: score for text, _, score in model.pieces}
    longest = max(map(len, scores))
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY
    select_edges = _select_bpe_edges if model.merges_pairs else _select_unigram_edges

    def get_incoming_edges(word: str, end: int) -> Edges:
        candidates = (
            word[end - size : end] for size in range(2, min(end, longest) + 1)
        )
        multi_char_edges = [
            (len(piece), scores[piece]) for piece in candidates if piece in scores
        ]
        return [(1, scores.get(word[end - 1], unknown_score)), *multi_char_edges]

    def encode_piece(piece: str) -> list[int]:
        if piece in piece_ids or not model.byte_ids:
            return [piece_ids.get(piece, model.unknown_id)]
        return [model.byte_ids[byte] for byte in piece.encode(errors="surrogateescape")]

    def encode_word(word: str) -> list[int]:
        sizes = [
            0,
            *select_edges(
                (get_incoming_edges(word, end) for end in range(1, len(word) + 1)),
                longest,
            ),
        ]
        reversed_ids, end = [], len(word)
        while end:
            reversed_ids += reversed(encode_piece(word[end - sizes[end] : end]))
            end -= sizes[end]
        return reversed_ids[::-1]

    return [encode_word(word.decode(errors="surrogateescape")) for word in words]


def _select_unigram_edges(lattice: Iterable[Edges], longest: int) -> Iterator[int]:
    """Yield the size of the best incoming edge at each position for a unigram model."""
    path_scores = deque([0.0], longest)
    for edges in lattice:
        best_score, best_size = max(
            (path_scores[-size] + score, size) for size, score in edges
        )
        path_scores.append(best_score)
        yield best_size


def _select_bpe_edges(lattice: Iterable[Edges], longest: int) -> Iterator[int]:
    """Yield the size of the best incoming edge at each position for a BPE model.

    For each recent position, track the symbols that end there and their competing merges, keyed by symbol size.
    """
    history = deque(maxlen=longest)
    for edges in lattice:
        current = _Symbol(1, math.inf, math.inf)
        symbols_by_size = {}
        for size, score in edges[1:]:
            left, competing_merge = history[-current.size].get(
                size - current.size, (None, None)
            )
            if left and (
                not competing_merge
                or (
                    current.score > competing_merge.score
                    and score > competing_merge.bar
                )
            ):
                threshold = (
                    left.score if left.score < min(current.score, score) else score
                )
                merged = _Symbol(size, min(score, left.score, current.score), threshold)
                symbols_by_size[current.size] = current, merged
                current = merged
        symbols_by_size[current.size] = current, None
        history.append(symbols_by_size)
        yield current.size
