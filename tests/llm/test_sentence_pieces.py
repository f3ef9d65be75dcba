"""Tests for Viterbi encoding against a naive search and sentencepiece, and for round trips."""

from __future__ import annotations

import os
import struct
from itertools import pairwise
from math import inf
from random import Random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from tierhouse.llm.double_array import build_trie
from tierhouse.llm.queries import PIECE_MODEL_FILE, load_default_piece_model
from tierhouse.llm.sentence_pieces import (
    load_piece_model,
    with_decoded_text,
    with_token_ids,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "  two  blanks  ",
    "▁marker▁",
    "<s></s><0x41><unk>",
    "\U00013000é\r\n",
]


@pytest.fixture(scope="module")
def model():
    return load_default_piece_model()


def encode_texts(model, texts) -> list[list[int]]:
    ids, offsets = model.encode(texts)
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def build_unigram_proto(scores: dict[str, float]) -> bytes:
    """Serialize a synthetic unigram model with byte fallback as a protobuf message."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces += [encode_piece(text, score, 1) for text, score in scores.items()]
    unigram_fallback_spec = b"\x18\x01\x98\x02\x01"
    preserve_whitespace_spec = b"\x20\x00"
    return (
        b"".join(pieces)
        + encode_field(2, unigram_fallback_spec)
        + encode_field(3, preserve_whitespace_spec)
    )


def test_trie_finds_all_matches_at_every_offset():
    rng = Random(1)
    alphabet = [0, 1, 97, 98, 255]
    keys = {bytes(rng.choices(alphabet, k=rng.randint(1, 6))): n for n in range(600)}
    data = bytes(rng.choices(alphabet, k=500))
    trie = build_trie(keys)
    matches = trie.matches(
        np.frombuffer(data, np.uint8), np.arange(500), np.full(500, 500)
    )
    spans = (
        (start, end)
        for start in range(500)
        for end in range(start + 1, min(start + 7, 501))
    )
    assert sorted(zip(*matches)) == [
        (start, end, keys[data[start:end]])
        for start, end in spans
        if data[start:end] in keys
    ]


@pytest.mark.parametrize("across_words", [False, True])
def test_unigram_token_ids_match_sentencepiece(tmp_path, across_words):
    rng = Random(2)
    letters = "abcé中" + "▁" * across_words
    stems = ("".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(150))
    scores = {rng.choice(["", "▁"]) + stem: -rng.randint(8, 96) / 8 for stem in stems}
    path = tmp_path / "unigram.model"
    path.write_bytes(build_unigram_proto(scores | {"▁": -3.5}))
    texts = ["".join(rng.choices("abcé中 \U0001f600", k=size)) for size in range(300)]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert encode_texts(load_piece_model(str(path)), texts) == expected


def test_segmentation_is_optimal(model):
    processor = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
    scores = {
        processor.id_to_piece(piece_id): model.scores[piece_id]
        for piece_id in range(259, len(processor))
    }
    texts = [
        generate_text(Random(3), 150, language).replace("\n", "  ")
        for language in ("aa", "bb", "cc")
    ]
    for text, ids in zip(texts, encode_texts(model, texts)):
        normalized, best_scores = f" {text}".replace(" ", "▁"), [0.0]
        for end in range(1, len(normalized) + 1):
            starts = range(max(end - 16, 0), end)
            best_scores.append(
                max(
                    best_scores[start] + scores.get(normalized[start:end], -inf)
                    for start in starts
                )
            )
        assert model.scores[ids].sum() == pytest.approx(best_scores[-1], abs=1e-6)
        assert processor.decode(ids) == text
    assert processor.id_to_piece(encode_texts(model, ["the world\n"])[0]) == [
        "▁the",
        "▁world",
        "<0x0A>",
    ]


def test_edge_case_long_and_duplicate_texts_round_trip(spark, model):
    texts = [*TEXTS, *TEXTS, generate_text(Random(4), 400_000), "中文" * 100_000]
    tokens_df = with_token_ids(
        with_conflicting_columns(create_documents_df(spark, texts), "token_ids"), model
    )
    rows = collect_sorted_by_id(with_decoded_text(tokens_df, model))
    assert [row["text"] for row in rows] == [text or "" for text in texts]
    assert all(
        row["round_trips"] and min(row["token_ids"], default=3) >= 3 for row in rows
    )
    assert [row["n_tokens"] for row in rows[:2]] == [0, 0]
    assert rows[len(TEXTS) - 1]["n_byte_tokens"] >= 5


def test_decoding_handles_null_special_and_invalid_ids(spark, model):
    ids_df = create_df(
        spark,
        "token_ids array<int>",
        zip([None, [1, 2], [None], [-5, 10**6], [3 + 0xFF]]),
    )
    decoded = collect_sorted_rows(with_decoded_text(ids_df, model).select("text"))
    assert decoded == [("",), ("",), ("⁇ ",), ("⁇  ⁇ ",), ("\ufffd",)]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_null_input_produces_no_tokens(spark, model, texts):
    rows = collect_sorted_by_id(
        with_token_ids(create_documents_df(spark, texts), model)
    )
    assert [row["token_ids"] for row in rows] == [[]] * len(texts)
