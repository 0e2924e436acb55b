"""Run every query on tables where all non-ID columns are null, so entire tasks receive no words or vectors."""

import pytest

from larder.llm import queries
from tests.llm.corpora import DOCUMENT_SCHEMA, create_df

TABLE_SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}

EMPTY_SHA1 = "da39a3ee5e6b4b0d3255bfef95601890afd80709"
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
END_ID_CRC32 = 2583214201

EXPECTED_RESULTS = {
    queries.mixed_sources: [(0, 0, 0, 0.0, 0)],
    queries.jaccard_components: [(0, 0, 0)],
    queries.deduplicated_substrings: [(0, 0, 0, EMPTY_SHA256)],
    queries.best_bm25_matches: [],
    queries.nearest_vectors: [],
    queries.predicted_languages: [(0, False, "und", 0.0)],
    queries.archived_pages: [(0, 0, EMPTY_SHA1, "response", None, None)],
    queries.packed_pieces: [(0, 0, 0, 1, END_ID_CRC32, 0, 0, 0)],
    queries.quality_selection: [(0, 0, 0.0, None, False)],
    queries.balanced_shards: [(0, 1, 0, "bytes", 0, 0, None)],
}


@pytest.fixture(scope="module")
def null_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("nulls")
    for name, schema in TABLE_SCHEMAS.items():
        create_df(spark, [(0, *[None] * schema.count(","))], schema).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_handles_null_columns(spark, null_tables, query):
    assert query(spark, null_tables).collect() == EXPECTED_RESULTS[query]
