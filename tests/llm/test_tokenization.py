"""Tests for encoding, byte offsets and decoding, with the sentencepiece library as the reference."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    sort_by_id,
    generate_text,
    with_conflicting_columns,
)
from tripcast.llm.pieces.model import DEFAULT_MODEL, load_piece_model, parse_piece_model
from tripcast.llm.tokenization import decode, encode, round_trip

# Text fragments that exercise merges, normalisation, character removal, combining characters and byte fallback.
FRAGMENTS = [
    *" \n\r\t▁;.eA1é地😀ﬁ㍿½́¨​　\x00\x7f�",
    "   ",
    "the",
    "ing",
    "ｶﾞ",
    "<s>",
    "<0x41>",
]
# Synthetic user-defined symbols that overlap, contain whitespace, or would otherwise be normalised.
SYMBOLS = ["<TURN>", "<TURN>\n", "N><", "▁<mask>", "\t\t", "ﬁﬁ", ";▁▁;", "😀😀"]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS + SYMBOLS) | st.text(max_size=3), max_size=25
).map("".join)


def load_model_proto() -> ModelProto:
    return ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    )


def build_model_variant(name: str) -> ModelProto:
    """Build a variant of the stored model. It has no character map, so "mapped" variants use one from sentencepiece."""
    proto = load_model_proto()
    if "mapped" in name:
        serialized_spec = SentencePieceNormalizer(
            rule_name="nmt_nfkc_cf"
        ).serialized_normalizer_spec()
        proto.normalizer_spec.precompiled_charsmap = NormalizerSpec.FromString(
            serialized_spec
        ).precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = "squeezed" in name
    proto.normalizer_spec.add_dummy_prefix = "bare" not in name
    if "bare" in name:
        proto.trainer_spec.byte_fallback = False
        del proto.pieces[3:259]
    for symbol in SYMBOLS if "symbols" in name else ():
        proto.pieces.add(piece=symbol, type=ModelProto.SentencePiece.USER_DEFINED)
    return proto


@pytest.fixture(
    scope="module",
    params=[
        "stored",
        "mapped",
        "mapped and squeezed",
        "bare",
        "symbols",
        "mapped and squeezed with symbols",
    ],
)
def both(request):
    serialized_model = build_model_variant(request.param).SerializeToString()
    return parse_piece_model(serialized_model), SentencePieceProcessor(
        model_proto=serialized_model
    )


@settings(deadline=None, max_examples=150)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_ids_and_byte_spans_match_sentencepiece(both, texts):
    model, reference = both

    actual = zip(
        *(column.to_pylist() for column in model.encode_with_spans(pa.array(texts)))
    )

    for text, columns in zip(texts, actual, strict=True):
        assert list(zip(*columns)) == [
            (p.id, p.begin, p.end) for p in reference.encode_as_proto(text).pieces
        ]


@settings(deadline=None, max_examples=150)
@given(
    ids=st.lists(
        st.integers(0, 300)
        | st.integers(28_440, 28_710)
        | st.sampled_from([1, 28_705]),
        max_size=8,
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(both, ids):
    model, reference = both

    assert model.decode(pa.array([ids], pa.list_(pa.int32()))) == [
        reference.decode(ids)
    ]


def test_long_words_and_whitespace_runs_match_sentencepiece(both):
    model, reference = both
    texts = [
        "a" * 5_001,
        " " * 1_003 + "x",
        "international" * 300,
        generate_text(0, 300).replace(" ", ""),
        "😀" * 200,
    ]

    assert model.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


def test_user_defined_symbols_match_sentencepiece(both):
    model, reference = both
    texts = [
        "<TURN>\nthe <mask><TURN>",
        "<mask> ; ;  ;",
        "<TURN><TURN>",
        "ﬁﬁﬁ😀😀😀",
        "\t",
        "\t",
        "<TUR",
        "N>",
    ]

    ids = model.encode(pa.array(texts))

    assert ids.to_pylist() == reference.encode(texts)
    assert model.decode(ids) == reference.decode(reference.encode(texts))


def test_rejects_unsupported_model_type_and_out_of_range_ids(both):
    proto = load_model_proto()
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM

    with pytest.raises(ValueError, match="another algorithm"):
        parse_piece_model(proto.SerializeToString())
    with pytest.raises(ValueError, match="Token ids"):
        both[0].decode(pa.array([[-1]]))


def test_documents_round_trip_row_by_row(spark):
    model = load_piece_model(spark)
    reference = SentencePieceProcessor(
        model_proto=load_model_proto().SerializeToString()
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 30_000, "el")]),
        (1, "twice"),
        (1, "twice"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "ids", "decoded")

    actual = collect_sorted_rows(
        round_trip(docs, model), "doc_id", "ids", "decoded", "starts", "ends"
    )

    assert [row[:3] for row in actual] == sort_by_id(
        (n, reference.encode(text or ""), text or "") for n, text in rows
    )
    for _, _, text, starts, ends in actual:
        text_bytes = text.encode()
        assert (
            b"".join(
                text_bytes[start:end] for start, end in zip(starts, ends, strict=True)
            )
            == text_bytes
        )
    assert (
        collect_sorted_rows(
            decode(encode(docs, model), model),
            "doc_id",
            "ids",
            "decoded",
            "starts",
            "ends",
        )
        == actual
    )
    assert round_trip(docs.limit(0), model).count() == 0


def test_null_ids_decode_to_empty_string(spark):
    docs = documents(
        spark, [(1, None, None), (2, None, [None, 272])], "ids array<long>"
    )

    assert collect_sorted_rows(
        decode(docs, load_piece_model(spark)), "doc_id", "decoded"
    ) == [(1, ""), (2, "the")]
