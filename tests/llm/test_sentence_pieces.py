"""Compare token ids, byte offsets and decoded text with the SentencePiece library."""

from __future__ import annotations

import hashlib
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from scoutlake.llm import jobs, sentence_pieces
from scoutlake.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from scoutlake.llm.tokenizing import resolve_tokenizer_path
from scoutlake.session import create_local_df
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

MODEL = resolve_tokenizer_path(jobs.PIECE_MODEL)
FRAGMENTS = [
    *" \t\n\xa0　▁aAbe1.éßﬁ①㍿ｶﾞ字😀̣́¨각",
    "  ",
    "the",
    "<s>",
    "<0x41>",
    "A1",
    "ﬁﬁ",
    "ｶﾞ",
]


def field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field, with the length as a three-byte varint."""
    size = len(payload)
    return (
        bytes(
            [field_number << 3 | 2, size & 127 | 128, size >> 7 & 127 | 128, size >> 14]
        )
        + payload
    )


def build_tiny_model(model_type: int) -> bytes:
    """Build a synthetic model without byte fallback, so most characters are out of vocabulary."""
    pieces = [field(1, b"<unk>") + b"\x18\x02"]
    pieces += [
        field(1, p.encode()) + b"\x15" + struct.pack("<f", -n)
        for n, p in enumerate("▁a ab he ▁ a b e h".split())
    ]
    return b"".join(field(1, piece) for piece in pieces) + field(
        2, bytes([0x18, model_type])
    )


@pytest.fixture(
    scope="module",
    params=[
        "given",
        "compatibility",
        "keeping spaces",
        "unknowns",
        "unigram",
        "symbols",
        "symbols against rules",
    ],
)
def models(request):
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf", add_dummy_prefix=True, escape_whitespaces=True
    )
    base_model = Path(MODEL).read_bytes()
    spec = normalizer.serialized_normalizer_spec()
    symbols = b"".join(
        field(1, field(1, text.encode()) + b"\x18\x04")
        for text in ("㍿", "A1", "A1ﬁ", "ﬁﬁ", "ｶ")
    )
    model_proto = {
        "given": base_model,
        "compatibility": base_model + field(3, spec + b"\x20\x01"),
        "keeping spaces": base_model + field(3, spec + b"\x20\x00"),
        "unknowns": build_tiny_model(2),
        "unigram": build_tiny_model(1),
        "symbols": base_model + symbols,
        "symbols against rules": base_model + symbols + field(3, spec + b"\x20\x01"),
    }[request.param]
    return PieceModel(model_proto), SentencePieceProcessor(model_proto=model_proto)


@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_ids_and_offsets_match_sentencepiece(models, texts):
    model, reference = models
    for text, pieces in zip(texts, model.encode(pa.array(texts)).to_pylist()):
        expected = reference.encode_as_offset_mapping(text.encode())
        assert pieces["ids"] == expected["ids"]
        assert list(zip(pieces["starts"], pieces["ends"])) == expected["offsets"]


@settings(deadline=None, max_examples=150)
@given(texts=st.lists(st.text(max_size=20), min_size=1, max_size=4))
def test_encode_and_decode_match_sentencepiece_on_arbitrary_text(models, texts):
    model, reference = models
    ids = model.encode(pa.array(texts)).field("ids")
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [
        reference.decode(row_ids) if row_ids else "" for row_ids in ids.to_pylist()
    ]


def test_segmentation_is_cached_for_large_vocabulary(monkeypatch):
    cache_misses = []
    segment = sentence_pieces._segment
    monkeypatch.setattr(
        sentence_pieces,
        "_segment",
        lambda model, words: cache_misses.extend(words) or segment(model, words),
    )
    # Generate random synthetic words.
    letters = np.random.default_rng(1).integers(
        ord("a"), ord("z"), (200_000, 20), np.uint8
    )
    letters[:, 1::2], letters[:, 0] = np.frombuffer(b"aeiou", np.uint8)[
        letters[:, 1::2] % 5
    ], ord(" ")
    model = PieceModel(Path(MODEL).read_bytes())
    texts = pa.array([letters.tobytes().decode()])
    first_result = model.encode(texts)
    cache_misses.clear()
    assert model.encode(texts).equals(first_result) and len(cache_misses) < 10_000


def test_round_trip_handles_edge_case_texts(spark):
    texts = [None, "", "né 😀", "né 😀", generate_text(1, 100_000)]
    docs_df = with_conflicting_columns(documents(spark, texts), "pieces", "decoded")
    result_df = decode_pieces(encode_pieces(docs_df, MODEL), MODEL)
    assert result_df.columns == docs_df.columns
    assert collect_by_doc_id(result_df, "decoded") == [text or "" for text in texts]
    pieces = collect_by_doc_id(result_df, "pieces")
    assert pieces[0] == pieces[1] == ([], [], []) and pieces[2] == pieces[3]
    assert [
        texts[2].encode()[start:end].decode() for start, end in zip(*pieces[2][1:])
    ] == ["né", " ", "😀"]
    assert decode_pieces(encode_pieces(docs_df.limit(0), MODEL), MODEL).collect() == []


def test_decode_handles_null_and_out_of_range_ids(spark):
    ids_df = create_local_df(
        spark, [(0, None), (1, [None]), (2, [10**6])], "doc_id bigint, ids array<int>"
    )
    assert collect_by_doc_id(decode_pieces(ids_df, MODEL, "ids"), "decoded") == [
        "",
        " ⁇ ",
        " ⁇ ",
    ]


def test_round_trip_matches_sentencepiece_on_sample_corpus(spark, sample_dir):
    reference = SentencePieceProcessor(model_file=MODEL)

    def build_expected_row(row):
        ids = reference.encode(row.text)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), reference.decode(ids))
        ]
        return row.doc_id, len(ids), *digests, len(row.text.encode())

    expected = map(build_expected_row, jobs.read_corpus(spark, sample_dir).collect())
    assert sorted(jobs.round_trip_pieces(spark, sample_dir).collect()) == sorted(
        expected
    )
