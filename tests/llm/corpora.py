"""Test helpers for generating and tokenizing synthetic text."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ta", "ri", "po", "de", "fu", "ga", "he")


def generate_text(rng: random.Random, num_words: int, syllables=_SYLLABLES) -> str:
    """Generate a text of random words with one to four syllables each."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text after `num_edits` random word substitutions."""
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_df(spark, rows, ddl_schema: str, partitions: int = 2) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    schema = to_arrow_schema(StructType.fromDDL(ddl_schema))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table).coalesce(partitions)


def create_documents_df(spark, texts, partitions: int = 2) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return create_df(spark, enumerate(texts), "doc_id long, text string", partitions)
