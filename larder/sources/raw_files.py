"""Read raw text files as (file_path, file_text) rows, the input format of the bronze file jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from larder.session import limit_listing_parallelism
from larder.storage import files

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_raw_files(
    spark: SparkSession,
    root: str,
    pattern: str = "*",
    stream: DataStreamReader | None = None,
) -> DataFrame:
    """Recursively read the UTF-8 files under `root` that match `pattern`, with relative path and modification time.

    A file is opened only if `file_text` is used. Its content is loaded as a single value, so the size limit is 2 GB.
    Spark skips empty files and hidden folders such as `_temporary`. Pass a `stream` reader to ingest files
    as they arrive.
    """
    reader = (stream or spark.read).format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return reader.load(root, recursiveFileLookup=True, pathGlobFilter=pattern).select(
        _relative_path(spark, root).alias("file_path"),
        F.col("content").cast("string").alias("file_text"),
        F.col("modificationTime").alias("modified_at"),
    )


def read_raw_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read UTF-8 files as one row per `line`, with `file_name` and `file_size`.

    Files are split across tasks, so they can be any size. Line order is preserved within each `split`,
    which is identified by its starting byte offset.
    """
    with limit_listing_parallelism(spark):
        lines = spark.read.text(list(paths), lineSep="\n")
    split = F.col("_metadata.file_block_start").alias("split")
    return lines.select(
        F.col("value").alias("line"),
        "_metadata.file_name",
        "_metadata.file_size",
        split,
    )


def _relative_path(spark: SparkSession, root: str) -> Column:
    # Escape "+" first: it is literal in a file URI, but url_decode uses form encoding and would turn it into a space.
    full_path = F.url_decode(
        F.replace(
            F.parse_url("_metadata.file_path", F.lit("PATH")), F.lit("+"), F.lit("%2B")
        )
    )
    return F.substr(
        full_path, F.lit(len(files.absolute_path(spark, root).rstrip("/")) + 2)
    )
