"""Tests for token pieces against the reference tokenizer, and for sequence packing against its bounds."""

import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from larder.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    improve_by_swaps,
    pack_pieces,
)
from larder.llm.queries import TOKENIZER, packed_pieces
from larder.llm.tokens import (
    CachingEncoder,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from larder.sources.named_tables import read_table
from tests.comparing import to_multiset
from tests.llm.corpora import create_df

PIECE_SCHEMA = "doc_id long, piece int, length long"
EDGE_CASE_FRAGMENTS = [*" \t\n\x0b\x7f\x85\xa0'Σİ\u0301e", "'s", "12", "<|endoftext|>"]


def compute_expected_pieces(rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(chunk := ids[start : start + capacity]),
                    chunk.tobytes(),
                )
            )
    return pieces


def group_by_sequence(rows, capacity: int) -> dict:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert (
            row.offset
            == sum(previous.length for previous in sequences[row.sequence_id])
            <= capacity - row.length
        )
        sequences[row.sequence_id].append(row)
    return sequences


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_caching_encoder_matches_tokenizer(name, by_word):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.by_word == by_word

    @settings(database=None, deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
                "".join
            ),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        ids, counts = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected

    assert_encodings_match()


def test_swaps_use_fewer_bins_than_best_fit():
    lengths = [5, 4, 3, 3, 3, 2]
    bins = best_fit_decreasing(lengths, 10)
    assert (len(bins), len(improve_by_swaps(lengths, bins, 10))) == (3, 2)


def test_swaps_approach_lower_bound_when_best_fit_does_not():
    lengths = random.Random(1).choices(range(700, 1800), k=1500)
    lower_bound = -(-sum(lengths) // 4096)
    bins = best_fit_decreasing(lengths, 4096)
    assert (
        len(improve_by_swaps(lengths, bins, 4096))
        < 1.01 * lower_bound
        < 1.03 * lower_bound
        < len(bins)
    )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=60))
def test_swaps_preserve_pieces_and_never_worsen_packing(lengths):
    def compute_bin_loads(bins):
        return [sum(lengths[piece] for piece in pieces) for pieces in bins]

    before = best_fit_decreasing(lengths, 30)
    after = improve_by_swaps(lengths, before, 30)
    assert sorted(piece for pieces in after for piece in pieces) == list(
        range(len(lengths))
    )
    assert max(compute_bin_loads(after)) <= 30 and len(after) <= len(before)
    assert sum(load**2 for load in compute_bin_loads(after)) >= sum(
        load**2 for load in compute_bin_loads(before)
    )


def test_edge_case_documents_round_trip_through_sequences(odd_documents):
    packed_df = pack_pieces(
        tokenize_into_pieces(odd_documents, resolve_tokenizer_path(TOKENIZER), 1, 512),
        512,
        sequences_per_task=200,
    )
    rows = packed_df.collect()
    texts = odd_documents.dropna(subset="doc_id").select("doc_id", "text").collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        compute_expected_pieces(texts, 512)
    )
    assert len({(row.doc_id, row.piece, row.copy) for row in rows}) == len(rows)
    expected = {
        key: b"".join(row.ids for row in pieces)
        for key, pieces in group_by_sequence(rows, 512).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected


def test_duplicate_pieces_are_distributed_across_tasks_regardless_of_order(spark):
    pieces_df = create_df(
        spark,
        [(1, 0, 3)] * 300 + [(doc_id, 0, 7) for doc_id in range(2, 302)],
        PIECE_SCHEMA,
    )
    pieces_df = pieces_df.selectExpr(
        "*", "1 AS offset", "2 AS part", "3 AS count", "4 AS row"
    )
    packed_rows = pack_pieces(pieces_df, 10, sequences_per_task=100).collect()
    assert len({row.sequence_id >> 32 for row in packed_rows if row.doc_id == 1}) == 3
    assert to_multiset(packed_rows) == to_multiset(
        pack_pieces(pieces_df.repartition(5), 10, sequences_per_task=100)
    )


def test_swap_candidates_include_pairs_of_larger_pieces():
    # The 701 piece only fits if both 300 and 400 are swapped out; no smaller swap helps.
    lengths = [*[10] * 8, 300, 400, 701]
    bins = improve_by_swaps(
        [*lengths, 781, 391, 391, 391],
        [list(range(10)), [10], [11], [12], [13], [14]],
        781,
    )
    assert [*range(8), 10] in map(sorted, bins)


def test_underfilled_sequences_are_merged_across_tasks(spark):
    pieces_df = spark.range(1000).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id % 5 AS length"
    )
    rows = pack_pieces(pieces_df, 50, sequences_per_task=5).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(pieces_df)
    assert len(group_by_sequence(rows, 50)) == 60


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_df(spark, [(1, 0, 11), (2, 0, None), (3, 0, 10)], PIECE_SCHEMA), 10
        )


def test_empty_input_returns_no_rows(no_documents):
    assert (
        pack_pieces(
            tokenize_into_pieces(no_documents, resolve_tokenizer_path(TOKENIZER), 1, 8),
            8,
        ).collect()
        == []
    )


def test_query_packs_all_tokens_near_optimally(spark, sample_tables):
    rows = packed_pieces(spark, sample_tables).collect()
    pieces = compute_expected_pieces(
        read_table(spark, sample_tables, "documents")
        .select("doc_id", "text")
        .collect(),
        4096,
    )
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    assert (
        len(group_by_sequence(rows, 4096)) <= sum(row.length for row in rows) / 4096 + 2
    )


def test_duplicate_pieces_are_numbered_across_tasks(spark):
    # A third of the rows are duplicates of one piece with a null doc_id, spread across all tasks.
    columns = [
        "IF(id % 3 = 0, NULL, id) AS doc_id",
        "0 AS piece",
        "1 + id % 3 AS length",
        "'ids' AS ids",
    ]
    packed_df = pack_pieces(
        spark.range(900, numPartitions=5).selectExpr(*columns),
        10,
        sequences_per_task=50,
    )
    rows = packed_df.collect()
    assert sorted(row.copy for row in rows if row.doc_id is None) == list(range(300))
    assert to_multiset(
        (row.copy, row.ids) for row in rows if row.doc_id
    ) == to_multiset([(0, "ids")] * 600)
    assert len(group_by_sequence(rows, 10)) < 180 + 4
