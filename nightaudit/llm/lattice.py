"""Segmenting words into SentencePiece ids on a relational lattice.

A word's substrings, up to the length of the longest piece, are joined to the piece table. The matches are the edges
of its lattice. A Viterbi fold goes through them from left to right, keeps one surviving edge into each position, and
traces the survivors back from the word's end. It takes the edges as they leave the join, for thousands of words in
step, so they are never sorted or gathered into lists.

Which edge survives depends on the kind of model. Unigram scores are log-probabilities, so the highest sum wins. BPE
scores only say which merge comes first, and their sum means nothing. There a longer edge wins if its merge comes
before the one that would use up its left part. Either way the path is the one the sentencepiece package finds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightaudit.llm.batches import group_by_key, iter_blocks
from nightaudit.llm.piece_model import PieceModel
from nightaudit.operators.frames import literal_frame

# How far below the worst piece a unigram model scores a character that it lacks.
UNKNOWN_PENALTY = 10.0
# More than the 512 characters that the model format allows a piece.
_SIZE_RADIX = 1000
_NONE = -1
_FOLD_BYTES = 2 * 1024 * 1024


def build_edges(words: DataFrame, model: PieceModel, payload: str) -> DataFrame:
    """The edges of each non-empty ``word``, in order of ``end`` and ``size``. The first carries the ``payload`` column.

    A character that the model lacks has the ``id`` -1 and its bytes in ``unknown``. The piece table, whose size is the
    model's, is broadcast. Nothing is shuffled, so the edges of a word stay next to each other.
    """
    numbered = ((text, number) for text, number, _ in model.pieces)
    pieces = literal_frame(
        words.sparkSession, numbered, StructType.fromDDL("piece string, id int")
    )
    longest = max(len(text) for text, _, _ in model.pieces)
    substrings = (
        words.withColumn("end", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn(
            "size", F.explode(F.sequence(F.lit(1), F.least("end", F.lit(longest))))
        )
        .withColumn("piece", F.expr("substring(word, end - size + 1, size)"))
    )
    matched = substrings.join(F.broadcast(pieces), "piece", "left").filter(
        "id IS NOT NULL OR size = 1"
    )
    return matched.select(
        "end",
        "size",
        F.coalesce("id", F.lit(_NONE)).alias("id"),
        F.when(F.isnull("id"), F.col("piece").cast("binary")).alias("unknown"),
        F.when(F.col("end") == 1, F.col(payload)).alias("payload"),
    )


@dataclass(frozen=True)
class Viterbi:
    """The fold over a model's ``edges``. ``scores`` go by id, and the last is that of an unknown character."""

    scores: np.ndarray
    merges_pairs: bool
    unknown_id: int
    byte_ids: np.ndarray

    @classmethod
    def of(cls, model: PieceModel) -> Viterbi:
        _, numbers, known = map(list, zip(*model.pieces, strict=True))
        scores = np.full(len(model.surfaces) + 1, min(known) - UNKNOWN_PENALTY)
        scores[numbers] = known
        return cls(
            scores,
            model.merges_pairs,
            model.unknown_id,
            np.array(model.byte_ids, np.int32),
        )

    def paths(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        """The payloads and the ids of the words in one partition of ``edges``, some thousands at a time."""
        for lattices in _rebatch_by_word(batches):
            ends, sizes, ids = (
                lattices[name].to_numpy() for name in ("end", "size", "id")
            )
            fold = _select_bpe_edges if self.merges_pairs else _select_unigram_edges
            survivors = fold(ends, sizes, self.scores[ids])
            path = lattices.select(["end", "size", "id", "unknown"]).take(
                _backtrack(survivors, ends, sizes)
            )
            yield lattices["payload"].filter(
                ends == 1
            ).combine_chunks(), self._ids_along(path)

    def _ids_along(self, path: pa.Table) -> pa.ListArray:
        ids = path["id"].to_numpy()
        counts = np.ones(len(path), np.int32)
        fallback = self.unknown_id
        if len(self.byte_ids):
            counts = pc.binary_length(path["unknown"]).fill_null(1).to_numpy()
            fallback = self.byte_ids[
                np.frombuffer(
                    b"".join(path["unknown"].drop_null().to_numpy()), np.uint8
                )
            ]
        ids = ids.repeat(counts)
        ids[ids == _NONE] = fallback
        starts = (counts.cumsum() - counts)[
            pc.equal(path["end"], path["size"]).to_numpy()
        ]
        return pa.ListArray.from_arrays(np.append(starts, len(ids)), ids)


def _rebatch_by_word(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same edges, in tables that do not end in the middle of a word."""
    unfinished = []
    for block in iter_blocks(batches, _FOLD_BYTES):
        rows = pa.concat_tables([*unfinished, block])
        last_word = np.flatnonzero(rows["end"].to_numpy() == 1)[-1]
        unfinished = [rows.slice(last_word)]
        if last_word:
            yield rows.slice(0, last_word)
    yield from unfinished


def _iter_edge_steps(
    ends: np.ndarray, sizes: np.ndarray, shortest: int
) -> Iterator[np.ndarray]:
    """The edges of at least the given size, from left to right. A step has at most one of each word."""
    chosen = np.flatnonzero(sizes >= shortest)
    _, order, offsets = group_by_key(
        ends[chosen].astype(np.int64) * _SIZE_RADIX + sizes[chosen]
    )
    return (chosen[order[start:end]] for start, end in pairwise(offsets))


def _select_unigram_edges(
    ends: np.ndarray, sizes: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """The surviving edge into each position, for a unigram model. Positions are counted on from word to word."""
    positions = np.cumsum(sizes == 1) - 1
    survivors = np.flatnonzero(sizes == 1)
    best = np.full(len(survivors), -np.inf)
    for edge in _iter_edge_steps(ends, sizes, 1):
        at = positions[edge]
        total = (
            np.where(ends[edge] > sizes[edge], best[at - sizes[edge]], 0.0)
            + scores[edge]
        )
        wins = total >= best[at]
        best[at[wins]], survivors[at[wins]] = total[wins], edge[wins]
    return survivors


def _select_bpe_edges(
    ends: np.ndarray, sizes: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """The same for a BPE model. The winners into a position are the symbols that successively end the text up to there.

    The lowest score among the merges that build a symbol says when it is ``complete``. An edge joins the newest symbol,
    the ``tip``, to the one on its ``left``. It loses if the ``rival``, the next symbol to end where that one does, is
    complete no later than the tip, or if it does not score above the rival's ``bar``: the lowest score among the merges
    that the rival still needs once the contested symbol is there.
    """
    # Single characters are there before any merge.
    is_symbol = sizes == 1
    positions = np.cumsum(is_symbol) - 1
    tips = np.flatnonzero(is_symbol)
    spans = positions * _SIZE_RADIX + sizes
    rivals = np.full(len(sizes), _NONE)
    complete, bar = np.full((2, len(sizes)), np.inf)
    for edge in _iter_edge_steps(ends, sizes, 2):
        tip, score = tips[positions[edge]], scores[edge]
        span_of_left = spans[edge] - sizes[tip] * (_SIZE_RADIX + 1)
        left = spans.searchsorted(span_of_left)
        rival = rivals[left]
        in_time = (rival == _NONE) | (
            (complete[tip] > complete[rival]) & (score > bar[rival])
        )
        wins = (spans[left] == span_of_left) & is_symbol[left] & in_time
        without_left = np.minimum(complete[tip], score)
        complete[edge] = np.minimum(complete[left], without_left)
        bar[edge] = np.where(complete[left] < without_left, complete[left], score)
        is_symbol[edge] = wins
        rivals[tip[wins]] = tips[positions[edge[wins]]] = edge[wins]
    return tips


def _backtrack(
    survivors: np.ndarray, ends: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """The survivors that lead to the end of each word, in order."""
    ends, sizes = ends[survivors], sizes[survivors]
    on_path = np.zeros(len(survivors), bool)
    at = np.flatnonzero(np.append(ends[1:] == 1, True))
    while len(at):
        on_path[at] = True
        at = (at - sizes[at])[ends[at] > sizes[at]]
    return survivors[on_path]
