"""Corpus fixtures. All texts are synthetic."""

import random

import pytest

from tests.llm.corpora import DOCUMENT_SCHEMA, generate_text


@pytest.fixture(scope="session")
def odd_rows():
    """Return rows with unique IDs, covering nulls, empty, very long and duplicate texts, and whitespace variants."""
    rng = random.Random(1)
    shared_text = generate_text(rng, 120)
    long_text = generate_text(rng, 60_000)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "12 345 !",
        "a b",
        "Ünï cödé keeps its\x00odd\x1fblanks ☃ 😀",
        shared_text,
        shared_text,
        "\x0b" + shared_text.upper().replace(" ", " \r\n\x0c") + " ",
        f"{generate_text(rng, 30)} {shared_text} {generate_text(rng, 30)}",
        shared_text + " more",
        "again " * 200,
        long_text,
        long_text + " and an end",
        "x" * 300_000,
        *(generate_text(rng, rng.randint(1, 300)) for _ in range(30)),
    ]
    sources = ["web", None, "books", "", "Zeitung"]
    languages = ["en", "de", None]
    ids = [-5, 2**62, *range(len(texts) - 2)]
    return [
        (doc_id, text, languages[i % 3], sources[i % 5], text and len(text) or None)
        for i, (doc_id, text) in enumerate(zip(ids, texts, strict=True))
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows, tmp_path_factory):
    """Return `odd_rows` as a DataFrame with duplicates, a null ID and columns that collide with internal names."""
    rows = [*odd_rows, *odd_rows[8:11], (None, "no id here", "en", "web", 10)]
    extra_cols = [
        "id",
        "size",
        "part",
        "count",
        "rank",
        "shard",
        "kept",
        "start",
        "length",
        "row",
        "key",
        "intervals",
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(3)
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    docs_df.selectExpr(
        "*", *(f"'clash' AS {name}" for name in extra_cols)
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.filter("doc_id = 123456789")
