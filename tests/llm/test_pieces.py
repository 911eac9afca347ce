from __future__ import annotations

import random
import struct

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from nightaudit.llm import lattice, pieces, queries
from nightaudit.llm.piece_model import PieceModel
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.rows import to_row_multiset

UNIGRAM, BPE, WORD = 1, 2, 3


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def assert_ids_match_sentencepiece(encoded_df, model):
    processor = SentencePieceProcessor(model_proto=model.content)
    rows = encoded_df.collect()
    assert rows and not [
        row.text
        for row in rows
        if row.text is not None and row.ids != processor.encode(row.text)
    ]


def write_test_model(model_dir, model_type, scores):
    """Write and load a model protobuf with the given pieces. The model collapses spaces and has no byte fallback."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    piece_fields = (
        encode_field(
            1, encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        )
        for piece, score in scores.items()
    )
    unk_field = encode_field(1, encode_field(1, b"<unk>") + b"\x18\x02")
    (model_dir / "own.model").write_bytes(
        unk_field
        + b"".join(piece_fields)
        + encode_field(2, bytes([0x18, model_type]))
        + encode_field(3, b"")
    )
    return PieceModel.load(model_dir / "own.model")


def test_sample_corpus_matches_sentencepiece_and_round_trips(spark, odd_corpus, model):
    encoded_df = (
        queries.piece_encodings(spark, odd_corpus)
        .join(queries.read_table(spark, odd_corpus), "doc_id")
        .cache()
    )
    assert_ids_match_sentencepiece(encoded_df, model)
    assert to_row_multiset(encoded_df, "round_trip") == {
        (True,): queries.read_table(spark, odd_corpus).count()
    }
    encoded_df.unpersist()


def test_random_pieces_in_small_blocks_match_sentencepiece(docs, model):
    rng = random.Random(6)
    vocab = [piece for piece, _, _ in model.pieces]
    random_texts = [
        "".join(rng.choices(vocab[: rng.choice([300, 32_000])], k=30))
        for _ in range(400)
    ]
    runs = [f"a{char * length}b" for char in " =.a\n" for length in range(1, 40)]
    encoded_df = pieces.encode(
        docs(enumerate([*random_texts, *runs, "a▁b"])), model, block_bytes=4000
    )
    assert_ids_match_sentencepiece(encoded_df, model)


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
def test_segmentation_with_random_scores_matches_sentencepiece(docs, tmp_path, kind):
    rng = random.Random(kind)
    vocab = sorted(
        {
            *"▁abc",
            *("".join(rng.choices("aabbc▁", k=rng.randint(2, 5))) for _ in range(500)),
        }
    )
    # Integer scores sum without rounding error, and the narrow range produces many ties.
    custom_model = write_test_model(
        tmp_path, kind, {piece: -rng.randint(1, 25) for piece in vocab}
    )
    samples = [
        "".join(rng.choices("aaabbbcc ", k=rng.randint(1, 40))) + "z" * (i % 2)
        for i in range(500)
    ]
    assert_ids_match_sentencepiece(
        pieces.encode(docs(enumerate(samples)), custom_model), custom_model
    )


def test_long_runs_without_split_points_match_sentencepiece(docs, model):
    runs = [
        f"a{pattern * length}b"
        for pattern in ("x", " ", "=", "ре", "the")
        for length in (4095, 4097, 9001)
    ]
    letters = "".join(random.Random(7).choices("acgt", k=30_000))
    assert_ids_match_sentencepiece(
        pieces.encode(docs(enumerate([*runs, letters, "x" * 300_000])), model), model
    )


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
def test_long_word_threshold_does_not_change_token_ids(docs, tmp_path, kind):
    rng = random.Random(kind)
    vocab = sorted(
        {
            *"▁abc",
            *("".join(rng.choices("aabbc▁", k=rng.randint(2, 5))) for _ in range(500)),
        }
    )
    custom_model = write_test_model(
        tmp_path, kind, {piece: -rng.randint(1, 25) for piece in vocab}
    )
    samples = [
        "".join(rng.choices("aaabbbcc ", k=length)) + "z"
        for length in [*range(200), 10_000]
    ]
    assert_ids_match_sentencepiece(
        pieces.encode(docs(enumerate(samples)), custom_model, longest_word=8),
        custom_model,
    )


def test_encodes_multi_batch_block_when_some_parts_have_no_words(docs, model):
    texts = [None, "", *(prose(seed) for seed in range(10))]
    docs_df = (
        docs(enumerate(texts))
        .withColumn("attachment", F.repeat(F.lit("x"), 900_000))
        .coalesce(1)
    )
    encoded_df = pieces.encode(docs_df, model).select("doc_id", "text", "ids").cache()
    assert to_row_multiset(encoded_df, "doc_id", "text") == dict.fromkeys(
        enumerate(texts), 1
    )
    assert_ids_match_sentencepiece(encoded_df, model)
    encoded_df.unpersist()


def test_blocks_are_combined_with_encodings_without_extra_shuffle(docs, model, capsys):
    pieces.encode(docs([(1, "one"), (2, "two")]), model).explain()
    assert "ENSURE_REQUIREMENTS" not in capsys.readouterr().out


def test_rejects_unsupported_model_types(tmp_path):
    with pytest.raises(ValueError, match="unigram and BPE"):
        write_test_model(tmp_path, WORD, {"▁a": -1})


def test_edge_case_and_long_rows_preserve_columns_and_round_trip(docs, model):
    texts = [*EDGE_CASE_TEXTS, prose(1, 100_000), "x" * 300_000, "ре" * 5000]
    docs_df = with_conflicting_columns(
        docs([*enumerate(texts), (3, "one"), (None, "one")])
    )
    encoded_df = pieces.encode(docs_df.withColumn("ids", F.lit(0)), model)
    assert encoded_df.columns == [*docs_df.columns, "ids"]
    assert to_row_multiset(
        encoded_df.withColumn("text", pieces.decode("ids", model)).drop("ids")
    ) == to_row_multiset(docs_df)


def test_decode_handles_control_and_invalid_ids(spark, model):
    ids_df = spark.sql(
        "VALUES (array(1, 272, 2)), (array(272, -1)), (array(272, NULL)), (array(258)) AS given (ids)"
    )
    decoded_df = ids_df.select(pieces.decode("ids", model))
    assert to_row_multiset(decoded_df) == {
        ("the",): 1,
        ("the ⁇ ",): 2,
        ("\N{REPLACEMENT CHARACTER}",): 1,
    }


@pytest.mark.parametrize("texts", [[], [None], [""]])
def test_handles_input_without_words(docs, model, texts):
    encoded_df = pieces.encode(docs(enumerate(texts)), model).withColumn(
        "back", pieces.decode("ids", model)
    )
    expected = [(None if text is None else [], text) for text in texts]
    assert [(row.ids, row.back) for row in encoded_df.collect()] == expected


def test_lattice_edges_stream_from_broadcast_join_without_aggregation(
    docs, model, capsys
):
    pieces.encode(docs([(1, "one"), (2, "two")]), model).explain()
    plan = capsys.readouterr().out
    assert (
        "BroadcastHashJoin [piece" in plan and plan.count("partial_collect_list") == 1
    )


def test_viterbi_handles_words_whose_edges_span_multiple_batches(
    spark, model, monkeypatch
):
    texts = ["a", "unbelievably" * 5, "x" * 90, "a\U0001f9ffb", "the"]
    words_df = spark.createDataFrame(
        [(f" {text}", text) for text in texts], "word string, text string"
    )
    batches = lattice.build_edges(words_df, model, "text").toArrow().to_batches(7)
    monkeypatch.setattr(lattice, "_FOLD_BYTES", 1000)
    paths = lattice.Viterbi.of(model).paths(batches)
    actual = [
        pair
        for keys, ids in paths
        for pair in zip(keys.to_pylist(), ids.to_pylist(), strict=True)
    ]
    assert actual == [
        (text, SentencePieceProcessor(model_proto=model.content).encode(text))
        for text in texts
    ]
