"""Tests for sequence packing, checked against the tokenizers library and a per-window round-robin simulation."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from scoutlake.llm import jobs, tokenizing
from scoutlake.llm.packing import assemble_sequences, pack_mixture
from scoutlake.llm.ragged import Ragged, find_runs
from scoutlake.llm.round_robin import RoundRobin
from scoutlake.llm.tokenizing import TextEncoder, WordCache, resolve_tokenizer_path
from scoutlake.operators import joins
from scoutlake.session import session_settings, create_local_df
from tests.llm.corpus import generate_text, with_conflicting_columns

TOKENIZER = resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
SCHEMA = "doc_id bigint, source string, text string"
FRAGMENTS = [
    *" \t\n\r\v\f\x1c\x00\x85\xa0 　́.,'!aAbé1Σİ字😀",
    "'s",
    "  ",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[jobs.PACKING_TOKENIZER, jobs.CHAT_TOKENIZER])
def encoder(request):
    return TextEncoder(resolve_tokenizer_path(request.param))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def assert_windows_are_full(segments, window_size):
    sequence_lengths = defaultdict(int)
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (
            segment.offset == sequence_lengths[segment.sequence_id]
            and segment.length > 0
        )
        sequence_lengths[segment.sequence_id] += segment.length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    assert (
        set(list(sequence_lengths.values())[:-1]) <= {window_size}
        and max(sequence_lengths.values()) <= window_size
    )


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [row.tolist() for row in encoder.encode(pa.array(texts)).rows()] == expected


def test_falls_back_to_full_text_encoding_when_tokens_span_words(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.CHAT_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "spaced.json"))
    encoded = TextEncoder(str(tmp_path / "spaced.json")).encode(
        pa.array(["one, two.\nthree"])
    )
    assert encoded.values.tolist() == tokenizer.encode("one, two.\nthree").ids


def test_cache_returns_correct_ids_after_overflow_and_eviction():
    cache = WordCache(Ragged.of_ids, slot_bits=4)
    for seed in range(40):
        texts = Ragged.of_bytes(pa.array([generate_text(seed % 7, seed % 9)]))
        ids = cache.ids(texts, find_runs(texts, texts.values != 0x20))
        assert bytes(ids.values.tolist()).decode() == generate_text(
            seed % 7, seed % 9
        ).replace(" ", "")


def test_cache_retains_words_when_below_capacity():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or Ragged.of_ids(words), slot_bits=10
    )
    texts = Ragged.of_bytes(pa.array([" ".join(map(str, range(10_000, 10_500)))]))
    for _ in range(2):
        cache_misses.clear()
        cache.ids(texts, find_runs(texts, texts.values != 0x20))
    # Only words evicted by a slot collision miss the cache on the second pass.
    assert len(cache_misses) < 150


def test_uncached_alphabetic_words_are_batch_encoded(ids_of, monkeypatch):
    individually_encoded = []
    encode = tokenizing._encode_apart
    monkeypatch.setattr(
        tokenizing,
        "_encode_apart",
        lambda model, words: individually_encoded.extend(words) or encode(model, words),
    )
    text = f"Begin {generate_text(1, 2000)}\nÉté it's 42"
    assert [*TextEncoder(TOKENIZER).encode(pa.array([text])).values, 1] == ids_of(text)
    assert sorted(individually_encoded) == [b" 42", b" it's", b"Begin"]


def test_ids_stay_aligned_when_normalizer_removes_or_splits_words(tmp_path):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Lowercase(), normalizers.Replace("q", "")]
    )
    tokenizer.save(str(tmp_path / "dropping.json"))
    texts = [" q", " İ", " the", " end"]
    encoded = TextEncoder(str(tmp_path / "dropping.json")).encode(pa.array(texts))
    assert [row.tolist() for row in encoded.rows()] == [
        tokenizer.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize("skipped", [0, 16 * 10**9])
def test_deficits_carry_over_to_any_starting_window(skipped):
    weights = [7, 5, 3, 1]
    window_size = 37
    rounds = 60
    deficits = [0] * 4
    expected = [[] for _ in weights]
    for _ in range(rounds):
        remaining = window_size
        for queue, weight in enumerate(weights):
            granted, deficits[queue] = divmod(
                deficits[queue] + remaining * weight, sum(weights[queue:])
            )
            remaining -= granted
            expected[queue].append(granted)

    schedule = RoundRobin([10**13] * 4, weights, window_size)
    for queue, expected_sizes in enumerate(expected):
        skipped_tokens = skipped * window_size * weights[queue] // sum(weights)
        grants = schedule.grants(
            queue,
            skipped_tokens + sum(expected_sizes[:23]),
            skipped_tokens + sum(expected_sizes),
        )
        assert (grants.ends - grants.starts).tolist() == expected_sizes[23:]
        assert (grants.windows - skipped).tolist() == list(range(23, rounds))


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 300), st.floats(0, 9)), min_size=1, max_size=6),
    st.integers(1, 40),
)
def test_schedule_assigns_unique_contiguous_token_positions(queues, window_size):
    totals, weights = zip(*queues)
    schedule = RoundRobin(totals, weights, window_size)
    positions = []
    for queue in np.flatnonzero(totals):
        grants = schedule.grants(queue, 0, totals[queue])
        assert [0, *grants.ends] == [*grants.starts, totals[queue]]
        for window_index, offset, start, end in zip(*grants):
            assert offset + end - start <= window_size
            positions += range(
                window_index * window_size + offset,
                window_index * window_size + offset + end - start,
            )
    assert sorted(positions) == list(range(sum(totals)))


def test_every_window_matches_target_mixture_across_partitions(spark, ids_of):
    rows = [
        (doc_id, "abc"[doc_id % 3], generate_text(doc_id, 20 + doc_id))
        for doc_id in range(90)
    ]
    docs_df = create_local_df(spark, rows, SCHEMA).repartition(5)
    segments = pack_mixture(
        docs_df, TOKENIZER, 1, window=101, mixture={"a": 0.6, "b": 0.3, None: 0.1}
    ).collect()
    assert_windows_are_full(segments, 101)
    token_counts = Counter()
    for segment in segments:
        token_counts[segment.sequence_id, segment.source] += segment.length
    last_a_window, last_b_window = (
        max(seq_id for seq_id, source in token_counts if source == target)
        for target in "ab"
    )
    assert last_a_window > 20 and last_b_window > last_a_window + 10
    for source, share in {"a": 0.6, "b": 0.3, "c": 0.1}.items():
        tokens = np.array(
            [token_counts[seq_id, source] for seq_id in range(last_a_window)]
        )
        assert (
            np.abs(tokens - 101 * share).max() < 2
            and np.abs(np.cumsum(tokens - 101 * share)).max() < 2
        )
    assert {
        token_counts[seq_id, "b"] for seq_id in range(last_a_window + 1, last_b_window)
    } == {75, 76}


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_packs_edge_case_documents_without_losing_tokens(
    spark, ids_of, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rows = [
        (1, "a", None),
        (2, None, ""),
        (3, "b", generate_text(3, 30_000)),
        (None, "c", "no id"),
        *[(4, "a", "twice")] * 2,
    ]
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), "ids", "offset"
    ).repartition(3)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        segments = pack_mixture(
            docs_df, TOKENIZER, 1, window=64, max_queues=2
        ).collect()
    assert_windows_are_full(segments, 64)
    packed = [
        (s.doc_id, s.start + i, id_)
        for s in segments
        for i, id_ in enumerate(np.frombuffer(s.ids, "<u4"))
    ]
    assert Counter(packed) == Counter(
        (row[0], *indexed_token)
        for row in rows
        for indexed_token in enumerate(ids_of(row[2]))
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def serialize_ids(*token_ids):
        return np.array(token_ids, "<u4").tobytes()

    rows = [
        (0, 2, 1, serialize_ids(7)),
        (0, 0, 2, serialize_ids(5, 6)),
        (1, 0, 4, serialize_ids(1, 2, 3, 4)),
    ]
    segments_df = create_local_df(
        spark, rows, "sequence_id bigint, offset bigint, length bigint, ids binary"
    )
    assert sorted(assemble_sequences(segments_df, pad_id=9, window=6).collect()) == [
        (0, 3, [0, 2], serialize_ids(5, 6, 7, 9, 9, 9)),
        (1, 4, [0], serialize_ids(1, 2, 3, 4)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_mixture(create_local_df(spark, [], SCHEMA), TOKENIZER, 1).collect() == []
    )


def test_sample_corpus_matches_reference_tokenization(spark, sample_dir, ids_of):
    expected = {
        row.doc_id: ids_of(row.text)
        for row in jobs.read_corpus(spark, sample_dir).collect()
    }
    segments = jobs.pack_documents(spark, sample_dir).collect()
    doc_offsets = Counter()
    assert_windows_are_full(segments, 2048)
    for segment in sorted(segments):
        ids = expected[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            doc_offsets[segment.doc_id],
            len(ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            np.array(ids[segment.start : segment.start + segment.length], "<u4")
        )
        doc_offsets[segment.doc_id] += segment.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in expected.items()}
