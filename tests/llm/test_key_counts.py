"""Test key counts against `Counter` with varying bucket counts. The texts are synthetic lists of numbers."""

import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import key_counts, parts
from larder.llm.key_counts import SliceKeys, count_keys
from larder.llm.parts import to_list_array
from larder.llm.rows import select_texts_with_size
from larder.llm.words import mix_bits
from larder.storage.scratch import stored_steps
from tests.llm.corpora import create_documents_df


def collect_key_counts(
    spark, key_lists: list[list[int]], with_values: bool, size: int | None = None
) -> dict:
    def extract_keys(documents):
        token_lists = [text.split() for text in documents["text"].to_pylist()]
        values = np.array(
            [int(token) for tokens in token_lists for token in tokens], np.uint64
        )
        metadata = {
            "doc_id": documents["doc_id"].to_numpy(),
            "sizes": np.array([len(tokens) for tokens in token_lists]),
        }
        return SliceKeys(values, mix_bits(values), metadata)

    def build_output_batch(result):
        values = result.values if with_values else np.zeros(len(result.counts))
        columns = (
            to_list_array(column.astype(np.int64), result.facts["sizes"])
            for column in (result.counts, values)
        )
        return pa.record_batch(
            [result.facts["doc_id"], *columns], names=["doc_id", "counts", "keys"]
        )

    texts = select_texts_with_size(
        create_documents_df(spark, [" ".join(map(str, keys)) for keys in key_lists])
    )
    texts = texts._replace(size=size or texts.size)
    schema = "doc_id long, counts array<long>, keys array<long>"
    with stored_steps(spark) as steps:
        rows = count_keys(
            steps, texts, extract_keys, build_output_batch, schema, with_values, 150
        ).collect()
    return {row.doc_id: list(zip(row.counts, row["keys"], strict=True)) for row in rows}


@pytest.mark.parametrize(
    ("with_values", "size"), [(True, None), (False, 200_000), (True, 40_000_000)]
)
def test_returns_count_per_occurrence_in_two_shuffles_at_any_size(
    spark, monkeypatch, with_values, size
):
    monkeypatch.setattr(parts, "_MOST_TASKS", 32)
    rng = random.Random(1)
    # Skew the data: one hot key accounts for a third of all occurrences.
    population = [7] * 1500 + list(range(1000, 4000))
    key_lists = [rng.choices(population, k=rng.randint(0, 30)) for _ in range(110)]
    totals = Counter(key for keys in key_lists for key in keys)
    expected_by_key = {
        key: (total, key if with_values and total > 1 else 0)
        for key, total in totals.items()
    }
    expected = {
        doc_id: [expected_by_key[key] for key in keys]
        for doc_id, keys in enumerate(key_lists)
    }
    with patch.object(key_counts, "map_parts", wraps=parts.map_parts) as shuffle_spy:
        assert collect_key_counts(spark, key_lists, with_values, size) == expected
    assert shuffle_spy.call_count == 2


def test_handles_slices_without_keys(spark):
    assert collect_key_counts(spark, [[], []], True) == {0: [], 1: []}
