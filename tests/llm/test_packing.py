"""Tests for sequence packing, checked against a packet-by-packet deficit round-robin."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from faunaflow.llm import packing, queries
from faunaflow.llm.packing import RoundRobinSchedule, assemble_sequences, pack_documents
from faunaflow.llm.tokens import DEFAULT_TOKENIZER_FILE, Encoder
from tests.llm.samples import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, document, generate_text
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder()


def get_token_sources(schedule: RoundRobinSchedule) -> list:
    """Simulate the schedule and return the source of each token in the stream."""
    remaining, stream = list(schedule.lengths), []
    deficits = [packing._CREDIT_SCALE // 2] * len(remaining)
    while any(remaining):
        for queue, source in enumerate(schedule.sources):
            deficits[queue] += schedule.quanta[queue]
            while remaining[queue] and deficits[queue] >= packing._CREDIT_SCALE:
                packet_size = min(schedule.packet, remaining[queue])
                stream += [source] * packet_size
                remaining[queue] -= packet_size
                deficits[queue] -= packing._CREDIT_SCALE
    return stream


def sort_and_check_contiguous(pieces_df, window: int) -> list:
    """Collect the pieces in order, asserting that they fill consecutive windows without gaps."""
    rows = pieces_df.orderBy("sequence_id", "offset").collect()
    position = 0
    for row in rows:
        assert divmod(position, window) == (row.sequence_id, row.offset)
        assert 0 < row.length <= window - row.offset
        position += row.length
    return rows


@settings(deadline=None, max_examples=300)
@given(text=st.text() | st.text("a 'sT1\n\t\x1c\x85\xa0é"))
@example(text="a<|endoftext|>b")
@example(text=" " * 1_100_000 + "x")
def test_encoder_matches_reference_tokenizer(encoder, ids_of, text):
    assert encoder.encode(text).tolist() == ids_of(text)


def test_encoder_supports_alternative_vocabulary():
    tokenizer_path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = (
        Tokenizer.from_file(tokenizer_path)
        .encode("Two Words", add_special_tokens=False)
        .ids
    )
    assert Encoder(tokenizer_path).encode("Two Words").tolist() == expected


@pytest.mark.parametrize(
    "proportions, packet", [(None, 1), ({"a": 1, "b": 9, None: 0.3}, 5)]
)
def test_round_robin_schedule_is_global_across_partitions(
    spark, as_at_scale, ids_of, proportions, packet
):
    rows = [
        document(id, generate_text(id, id % 40), ["a", "a", "b", None][id % 4])
        for id in range(120)
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    pieces_df = pack_documents(docs, proportions, window=64, packet=packet)
    stream = sort_and_check_contiguous(pieces_df, 64)

    lengths = dict.fromkeys(["a", "b", None], 0)
    reassembled = defaultdict(list)
    for piece in stream:
        assert piece.start == len(reassembled[piece.doc_id])
        reassembled[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
        lengths[piece.source] += piece.length
    assert reassembled == {id: [*ids_of(text), 0] for id, text, *_ in rows}
    sources = [piece.source for piece in stream for _ in range(piece.length)]
    assert sources == get_token_sources(
        RoundRobinSchedule.of(lengths, proportions, 64, packet)
    )
    assert collect_sorted_rows(
        pack_documents(docs.repartition(3), proportions, 64, packet)
    ) == collect_sorted_rows(pieces_df)


def test_full_windows_preserve_source_proportions_on_sample_data(
    spark, sample_dir, ids_of
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    token_ids = {doc.doc_id: np.array([*ids_of(doc.text), 0], "<u4") for doc in docs}
    windows = defaultdict(Counter)
    for piece in sort_and_check_contiguous(
        queries.packed_pieces(spark, sample_dir), 1024
    ):
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        windows[piece.sequence_id][piece.source] += piece.length
    totals = sum(windows.values(), Counter())
    assert totals.total() == sum(map(len, token_ids.values()))
    for window_counts in list(windows.values())[:-1]:
        for source, token_count in totals.items():
            assert (
                abs(window_counts[source] - 1024 * token_count / totals.total())
                <= 0.02 * 1024
            )


def test_packing_handles_edge_cases_and_empty_input(odd_docs, no_docs, ids_of):
    expected, packed = Counter(), Counter()
    for id, text, *_ in EDGE_CASE_ROWS:
        expected.update((id, token) for token in [*ids_of(text), 0])
    for piece in sort_and_check_contiguous(pack_documents(odd_docs), 1024):
        packed.update(
            (piece.doc_id, token) for token in np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert packed == expected
    assert pack_documents(no_docs).collect() == []


@pytest.mark.parametrize(
    "words, last", [(11, [257, 257, 257, 0]), (10, [257, 257, 0] + [9] * 5)]
)
def test_pads_sequence_unless_length_is_power_of_two(corpus, words, last):
    pieces_df = pack_documents(corpus(" a" * words), window=8, packet=2)
    sequences = (
        assemble_sequences(pieces_df, window=8, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        [257] * 8,
        last,
    ]


def test_rejects_source_missing_from_proportions(corpus):
    with pytest.raises(ValueError, match="positive proportion"):
        pack_documents(corpus("a"), {"books": 1})
