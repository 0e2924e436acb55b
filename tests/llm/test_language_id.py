"""Test language identification on held-out texts."""

import random

import numpy as np
import pyarrow as pa

from larder.llm.language_id import (
    fit_language_model,
    fit_svm,
    identify_languages,
    extract_text_features,
)
from larder.llm.queries import predicted_languages
from larder.sources.named_tables import read_table
from tests.comparing import to_multiset
from tests.llm.corpora import create_df, generate_text

# Synthetic languages labeled with real language codes. Related languages differ by one syllable.
SYLLABLES = {
    "da": ("sk", "en", "og", "de", "æ"),
    "nb": ("sk", "en", "og", "de", "øy"),
    "sv": ("sk", "en", "og", "de", "ä"),
    "ru": ("ст", "на", "ко", "ы"),
    "uk": ("ст", "на", "ко", "ї"),
    "xx": ("语", "言", "文"),
}


def test_distinguishes_closely_related_languages(spark):
    rng = random.Random(1)
    languages = list(SYLLABLES) * 80
    rows = [
        (doc_id, generate_text(rng, 25, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]
    docs_df = create_df(spark, rows, "doc_id long, text string, lang string")
    model = fit_language_model(docs_df.filter("doc_id < 300"), sample_per_language=40)
    assert model.families == [("da", "nb", "sv"), ("ru", "uk"), ("xx",)]
    assert len(model.machines) == 3 + 3 + 1
    predictions = identify_languages(
        docs_df.filter("doc_id >= 300").drop("lang"), model
    ).collect()
    assert [row.lang_pred for row in sorted(predictions)] == languages[300:]


def test_svm_maximizes_margin():
    features = np.array(
        [[1, 1], [1, -1], [3, 5], [-1, 1], [-1, -1], [-4, 2]], np.float32
    )
    weights = fit_svm(features, np.array([1, 1, 1, -1, -1, -1]))
    np.testing.assert_allclose(weights, [32 / 33, 0], atol=0.02)


def test_features_cover_full_text_without_leaking_across_rows():
    expected = extract_text_features(pa.array(["Ab, ç"]))[0]
    np.testing.assert_array_equal(
        extract_text_features(pa.array(["xyz", "", "ab! Ç", None, "q"]))[2], expected
    )
    features_a, features_b = extract_text_features(
        pa.array(["a " * 100_000 + "end", "a " * 100_000 + "fin"])
    )
    assert (features_a != features_b).any()


def test_handles_edge_case_documents(odd_documents, odd_rows):
    rows = identify_languages(
        odd_documents, fit_language_model(odd_documents)
    ).collect()
    has_letter = {row[0]: any(map(str.isalpha, row[1] or "")) for row in odd_rows}
    assert sorted(row.doc_id for row in rows) == sorted(has_letter)
    for row in rows:
        assert row.lang_pred in (("en", "de") if has_letter[row.doc_id] else ("und",))
        assert 0 < row.score <= 1 if has_letter[row.doc_id] else row.score == 0


def test_handles_single_language_or_empty_training_set(spark, no_documents):
    docs_df = create_df(
        spark, [(1, "word", "en")], "doc_id long, text string, lang string"
    )
    assert to_multiset(
        identify_languages(docs_df, fit_language_model(docs_df))
    ) == to_multiset([(1, "en", 1.0)])
    empty_model = fit_language_model(no_documents)
    assert to_multiset(identify_languages(docs_df, empty_model)) == to_multiset(
        [(1, "und", 0.0)]
    )
    assert identify_languages(no_documents, empty_model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, sample_tables):
    held_out_df = predicted_languages(spark, sample_tables).filter("held_out")
    eval_df = held_out_df.join(read_table(spark, sample_tables, "documents"), "doc_id")
    assert eval_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.95
