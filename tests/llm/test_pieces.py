"""Tests that token IDs, decoded texts and source spans match the SentencePiece library."""

from hashlib import sha256
from importlib.resources import files
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tablerecon.llm import queries
from tablerecon.llm.piece_model import SentencePieceModel
from tablerecon.llm.pieces import PieceEncoder, decode_pieces, encode_pieces
from tablerecon.llm.tokenizing import read_tokenizer_file
from tests.llm.made_up_corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    read_table_rows,
)
from tests.support import EDGE_CASE_TEXTS, to_multiset, make_df, get_physical_plan

# Synthetic fragments that normalization composes, decomposes, removes or replaces with spaces.
FRAGMENTS = [*EDGE_CASE_TEXTS, *"ﬁ①㍿½¨Ａｶﾞ▁　\xa0​\x01́e𠜎ﷺ", "   ", "<s>", "ﬂx"]
TEXTS = st.lists(st.one_of(st.sampled_from(FRAGMENTS), st.text(max_size=4))).map(
    "".join
)


def encode_protobuf_field(field_number: int, value: int | bytes) -> bytes:
    """Encode one protobuf field. Appending it to a serialized model overrides that setting."""

    def encode_varint(n: int) -> bytes:
        return bytes([n & 127 | 128]) + encode_varint(n >> 7) if n > 127 else bytes([n])

    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value


@pytest.fixture(scope="module")
def model():
    return read_tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(
    scope="module", params=["given", "mapped", "trimmed", "protected", "space_last"]
)
def variant(request, model):
    """Return our encoder and the reference processor for each normalizer variant of the model."""
    character_map = encode_protobuf_field(
        2, (files("sentencepiece") / "package_data/nmt_nfkc_cf.bin").read_bytes()
    )
    trim_spec = encode_protobuf_field(3, character_map + encode_protobuf_field(4, 1))
    patched_model = (
        model
        + {
            "given": b"",
            "mapped": encode_protobuf_field(
                3, character_map + encode_protobuf_field(3, 0)
            ),
            "trimmed": trim_spec,
            "protected": trim_spec
            + encode_protobuf_field(
                1, encode_protobuf_field(1, "ﬂx".encode()) + encode_protobuf_field(3, 4)
            ),
            "space_last": trim_spec
            + encode_protobuf_field(2, encode_protobuf_field(24, 1)),
        }[request.param]
    )
    encoder = PieceEncoder(SentencePieceModel.parse(patched_model), framed=False)
    return encoder, SentencePieceProcessor(model_proto=patched_model)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=3))
def test_ids_and_spans_match_sentencepiece(variant, texts):
    encoder, reference = variant
    encoded = encoder.encode([text.encode() for text in texts])
    for text, ids, offsets in zip(
        texts, *(column.to_pylist() for column in encoded), strict=True
    ):
        expected = reference.encode_as_offset_mapping(text)
        char_offsets = [len(text.encode()[:offset].decode()) for offset in offsets]
        assert np.frombuffer(ids, "<u4").tolist() == expected["ids"]
        assert list(pairwise(char_offsets)) == expected["offsets"]


def test_spans_match_hand_computed_offsets(spark, model):
    (row,) = encode_pieces(make_documents_df(spark, [(1, "a é𠜎")]), model).collect()
    # BOS, two words, four byte-fallback tokens (the last one carries the span), and EOS.
    assert row.offsets == [0, 0, 1, 4, 4, 4, 4, 8, 8]


def test_edge_case_rows_round_trip(spark, model):
    reference = SentencePieceProcessor(model_proto=model)
    round_trip_df = decode_pieces(
        encode_pieces(make_documents_df(spark, EDGE_CASE_DOCUMENTS), model), model
    )
    assert "Exchange" not in get_physical_plan(round_trip_df)
    expected = []
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        ids = reference.encode(text or "", add_bos=True, add_eos=True)
        n_bytes = len((text or "").encode())
        expected.append(
            (doc_id, np.array(ids, "<u4").tobytes(), reference.decode(ids), n_bytes)
        )
    result_df = round_trip_df.selectExpr(
        "doc_id", "ids", "decoded", "element_at(offsets, -1)"
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_handles_invalid_utf8_null_ids_and_empty_input(spark, model):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS STRING) AS text")
    assert encode_pieces(invalid_utf8_df, model, decoded=True).first().decoded == "a�"
    assert (
        decode_pieces(make_df(spark, "ids binary", [(None,)]), model).first().decoded
        == ""
    )
    assert encode_pieces(make_documents_df(spark, []), model).collect() == []


def test_job_digests_match_sentencepiece(spark, corpus, model):
    reference = SentencePieceProcessor(model_proto=model)
    expected = []
    for doc_id, text in read_table_rows("documents", "doc_id", "text"):
        ids = reference.encode(text, add_bos=True, add_eos=True)
        results = (np.array(ids, "<u4"), reference.decode(ids).encode())
        digests = [sha256(result).hexdigest() for result in results]
        expected.append((doc_id, len(ids), *digests, len(text.encode())))
    assert to_multiset(queries.piece_round_trip(spark, corpus)) == to_multiset(expected)
