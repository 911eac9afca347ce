"""Encode text to SentencePiece token ids and decode ids back to text.

Segmentation is implemented in ``lattice``. This module deduplicates words before segmentation and maps the token ids
back to the texts, without exploding to one row per word occurrence. Documents are packed into compressed blocks. Each
block emits one request per distinct word, identified by its slot (its index in the block's vocabulary), and is grouped
with the responses in the task that outputs its rows. A block is never fully decompressed: its rows are read and
written in small chunks.

Words are deduplicated across blocks within a region of at most 1,024 blocks. This limits skew by spreading frequent
words over many tasks, and bounds both the number of requests per word and the number of blocks a task responds to.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor

from nightaudit.llm.batches import (
    group_by_key,
    iter_blocks,
    releasing_memory,
    count_text_bytes,
)
from nightaudit.llm.columns import let, pack_row, unpack_row
from nightaudit.llm.lattice import Viterbi, build_edges
from nightaudit.llm.long_words import segment_long_words
from nightaudit.llm.piece_model import SPACE_MARK, PieceModel

BLOCK_BYTES = 40 * 1024 * 1024
MAX_WORD_BYTES = 4096

_PAYLOAD_SCHEMA = "block long, is_answer boolean, parcel binary"
_RESPONSE_SCHEMA = pa.schema([("slot", pa.int32()), ("ids", pa.list_(pa.int32()))])
# A block id combines the input partition id and the position within it. A region spans 64 partitions and 16 positions.
_POSITION_BITS = 24
_REGION_MASK = ~(63 << _POSITION_BITS | 15)
_LANES_PER_REGION = 4096
# Sized so that a task can sort its word requests in memory.
_TEXT_BYTES_PER_TASK = 8 * 1024 * 1024
_MAX_TASKS = 200_000
_RESPONSE_BYTES = 16 * 1024 * 1024
# Payloads are compressed in frames, and each frame is pre-tokenized in chunks.
_FRAME_BYTES = 8 * 1024 * 1024
_CHUNK_BYTES = 1024 * 1024


def encode(
    docs: DataFrame,
    model: PieceModel,
    longest_word: int = MAX_WORD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add an ``ids`` column with each text's token ids, matching the output of the sentencepiece package.

    Null text yields null and empty text yields an empty array. Row ids are ignored, duplicate rows are preserved, and
    empty input returns no rows. Out-of-vocabulary characters use byte fallback, or a single unknown id if the model
    has no byte pieces. Spans over ``longest_word`` bytes with no split point, such as one repeated letter, are
    segmented whole by ``long_words`` in the task that outputs their block. ``block_bytes`` sets how much text shares
    one vocabulary. Neither setting affects the result.
    """
    pre_tokenizer = _PreTokenizer.of(model)
    viterbi = Viterbi.of(model)
    packed_df = docs.select(pack_row(docs))
    num_tasks = min(count_text_bytes(docs) // _TEXT_BYTES_PER_TASK, _MAX_TASKS)
    num_tasks = max(num_tasks, docs.sparkSession.sparkContext.defaultParallelism)

    @releasing_memory
    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << _POSITION_BITS
        for block_id, block in enumerate(
            iter_blocks(batches, block_bytes), first_block_id
        ):
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "is_answer": [False],
                    "parcel": [_serialize_table(block)],
                }
            )

    @releasing_memory
    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, payload in zip(batch["block"], batch["parcel"], strict=True):
                vocab, _ = _merge_vocabularies(
                    pre_tokenizer.split(chunk).values.dictionary
                    for chunk in _iter_row_chunks(payload)
                )
                slots = np.flatnonzero(
                    pc.binary_length(vocab).to_numpy() <= longest_word
                ).astype(np.int32)
                short_words = vocab.take(slots)
                yield pa.record_batch(
                    {
                        "word": short_words,
                        "block": pa.repeat(block_id, len(slots)),
                        "slot": slots,
                    }
                )

    @releasing_memory
    def emit_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for responses in iter_blocks(
            starmap(_build_responses, viterbi.paths(batches)), _RESPONSE_BYTES
        ):
            block_ids, sort_indices, offsets = group_by_key(
                responses["block"].to_numpy()
            )
            sorted_responses = (
                responses.select(_RESPONSE_SCHEMA.names)
                .cast(_RESPONSE_SCHEMA)
                .take(sort_indices)
                .combine_chunks()
            )
            payloads = [
                _serialize_table(sorted_responses[start:end])
                for start, end in pairwise(offsets)
            ]
            yield pa.record_batch(
                {
                    "block": block_ids,
                    "is_answer": [True] * len(payloads),
                    "parcel": payloads,
                }
            )

    @releasing_memory
    def assemble_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        payloads = {False: [], True: []}
        for batch in batches:
            for is_response, payload in zip(
                batch["is_answer"].to_pylist(), batch["parcel"], strict=True
            ):
                payloads[is_response].append(payload)
        (block_payload,) = payloads[False]
        words_by_chunk = [
            pre_tokenizer.split(chunk) for chunk in _iter_row_chunks(block_payload)
        ]
        vocab, slots_by_chunk = _merge_vocabularies(
            words.values.dictionary for words in words_by_chunk
        )
        long_slots = np.flatnonzero(
            pc.binary_length(vocab).to_numpy() > longest_word
        ).astype(np.int32)
        long_word_ids = {
            "slot": long_slots,
            "ids": segment_long_words(vocab.take(long_slots).to_pylist(), model),
        }
        id_lookup = _build_token_id_lookup(
            payloads[True], pa.record_batch(long_word_ids, schema=_RESPONSE_SCHEMA)
        )
        for chunk, chunk_words, chunk_slots in zip(
            _iter_row_chunks(block_payload), words_by_chunk, slots_by_chunk, strict=True
        ):
            yield pa.record_batch(
                {
                    "row": chunk,
                    "ids": _map_words_to_ids(chunk_words, id_lookup.take(chunk_slots)),
                }
            )

    # Sort deterministically so that a task retried after executor loss rebuilds the same blocks.
    sorted_df = packed_df.sortWithinPartitions(F.xxhash64(F.col("row").cast("string")))
    blocks_df = sorted_df.mapInArrow(pack_blocks, _PAYLOAD_SCHEMA).repartition(
        num_tasks, "block"
    )
    lane_hash = F.xxhash64(
        F.col("block").bitwiseAND(_REGION_MASK),
        F.pmod(F.xxhash64("word"), F.lit(_LANES_PER_REGION)),
    )
    requests_df = blocks_df.mapInArrow(
        emit_requests, "word binary, block long, slot int"
    ).withColumn("word", F.col("word").cast("string"))
    partitioned_df = requests_df.withColumn(
        "lane", F.pmod(lane_hash, F.lit(num_tasks)).cast("int")
    ).repartitionById(num_tasks, "lane")
    words_df = partitioned_df.groupBy("word", "lane").agg(
        F.collect_list(F.struct("block", "slot")).alias("askers")
    )
    responses_df = build_edges(words_df, model, "askers").mapInArrow(
        emit_responses, _PAYLOAD_SCHEMA
    )
    # Both sides are co-partitioned, so grouping their union needs no extra shuffle.
    grouped_blocks = blocks_df.union(
        responses_df.repartition(num_tasks, "block")
    ).groupBy("block")
    schema = StructType([*packed_df.schema]).add("ids", ArrayType(IntegerType()))
    return unpack_row(grouped_blocks.applyInArrow(assemble_rows, schema), "ids")


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    This inverts ``encode`` up to the model's normalization, which at minimum replaces U+2581 with a space. Control ids
    are dropped, null and out-of-range ids are treated as unknown, and invalid UTF-8 bytes become U+FFFD.
    """
    hex_surfaces = [surface.hex() for surface in model.surfaces]
    surfaces = F.split(F.lit(",".join(hex_surfaces)), ",")
    hex_text = F.array_join(
        F.transform(ids, lambda token_id: F.get(surfaces, token_id)),
        "",
        hex_surfaces[model.unknown_id],
    )
    if model.adds_space:
        hex_text = let(
            hex_text,
            lambda value: F.when(
                value.startswith("20"), F.substr(value, F.lit(3))
            ).otherwise(value),
        )
    return F.make_valid_utf8(F.unhex(hex_text).cast("string"))


@dataclass(frozen=True)
class _PreTokenizer:
    """Normalizes text and splits it into words at boundaries that no piece in the model can span.

    Splits occur before a word's leading space and, for most models, around digits, punctuation and ideographs.
    """

    can_cut: np.ndarray
    prefix: bytes
    normalizer: bytes | None

    @classmethod
    def of(cls, model: PieceModel) -> _PreTokenizer:
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for left_byte, right_byte in {
            pair for text, _, _ in model.pieces for pair in pairwise(text.encode())
        }:
            can_split[left_byte, right_byte] = False
        return cls(
            can_split,
            b" " * model.adds_space,
            model.content if model.rewrites_text else None,
        )

    def split(self, rows: pa.StructArray) -> pa.ListArray:
        """Split each row's text into a list of dictionary-encoded words."""
        texts = self._normalized(rows.field("text"))
        text_offsets = np.append(
            0, pc.binary_length(texts).fill_null(0).to_numpy().cumsum()
        )
        data = np.frombuffer(texts.buffers()[2], np.uint8, text_offsets[-1])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.can_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        return pa.ListArray.from_arrays(
            offsets.searchsorted(text_offsets),
            words.dictionary_encode(),
            mask=texts.is_null(),
        )

    def _normalized(self, texts: pa.Array) -> pa.Array:
        if self.normalizer:
            normalize = SentencePieceProcessor(model_proto=self.normalizer).normalize
            normalized = (
                text and normalize(text).encode() for text in texts.to_pylist()
            )
        else:
            normalized = (
                text and self.prefix + text
                for text in texts.cast(pa.binary()).to_pylist()
            )
        return pa.array(
            [text and text.replace(SPACE_MARK.encode(), b" ") for text in normalized],
            pa.binary(),
        )


def _merge_vocabularies(
    vocabularies: Iterable[pa.Array],
) -> tuple[pa.Array, list[pa.Array]]:
    """Return the merged, deduplicated vocabulary and each input vocabulary's indices into it."""
    vocabularies = list(vocabularies)
    encoded = pa.concat_arrays(vocabularies).dictionary_encode()
    offsets = accumulate(map(len, vocabularies), initial=0)
    return encoded.dictionary, [
        encoded.indices[start:end] for start, end in pairwise(offsets)
    ]


def _build_responses(askers: pa.ListArray, ids: pa.ListArray) -> pa.RecordBatch:
    """Build one row per requesting (block, slot) pair with the token ids of the requested word."""
    requests = pa.RecordBatch.from_struct_array(askers.flatten())
    return requests.append_column("ids", ids.take(askers.value_parent_indices()))


def _build_token_id_lookup(
    responses: Iterable[pa.Scalar], long_word_ids: pa.RecordBatch
) -> pa.ListArray:
    """Return each word's token ids, indexed by vocabulary slot."""
    table = pa.Table.from_batches(
        [
            long_word_ids,
            *(batch for payload in responses for batch in _open_ipc_stream(payload)),
        ],
        _RESPONSE_SCHEMA,
    )
    return table.sort_by("slot")["ids"].combine_chunks()


def _map_words_to_ids(words: pa.ListArray, id_lookup: pa.ListArray) -> pa.ListArray:
    """Replace each row's words with their token ids, given the ids for each dictionary entry."""
    ids = id_lookup.take(words.values.indices)
    return pa.ListArray.from_arrays(
        ids.offsets.take(words.offsets), ids.values, mask=words.is_null()
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5), use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        for frame in iter_blocks(table.to_batches(), _FRAME_BYTES):
            writer.write_table(frame.combine_chunks())
    return sink.getvalue().to_pybytes()


def _open_ipc_stream(payload: pa.Scalar) -> pa.RecordBatchReader:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    )


def _iter_row_chunks(block: pa.Scalar) -> Iterator[pa.StructArray]:
    return (
        chunk["row"].combine_chunks()
        for chunk in iter_blocks(_open_ipc_stream(block), _CHUNK_BYTES)
    )
