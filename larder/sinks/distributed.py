"""Compressed columnar tables, hash-distributed across segments by a key.

Segments are Spark buckets, so tables with the same bucketing can be joined on their key without a shuffle.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.model.shop import get_table_spec
from larder.model.warehouse import DIM_CLIENTS, FACT_ORDERS
from larder.operators.sizing import cluster_for_write
from larder.operators.validation import TableSchema
from larder.session import run_in_parallel
from larder.sources.named_tables import read_lines, read_table
from larder.storage.lake import Lake

SEGMENTS = 16


def write_distributed(
    df: DataFrame, table: str, path: str, key: str, num_buckets: int = SEGMENTS
) -> None:
    """Write `df` to `path` as bucketed, zlib-compressed ORC and register it in the Spark catalog as `table`.

    A bucket containing a hot key is written by multiple tasks, producing multiple files.
    """
    bucket_id = F.pmod(F.hash(key), num_buckets)
    clustered = cluster_for_write(
        df.withColumn("_segment", bucket_id), "_segment"
    ).drop("_segment")
    writer = clustered.write.bucketBy(num_buckets, key).sortBy(key)
    writer.saveAsTable(
        table, format="orc", mode="overwrite", path=path, compression="zlib"
    )


@dataclass(frozen=True)
class SegmentedWarehouse:
    """Lake warehouse whose tables are registered in the Spark catalog and bucketed by their distribution key.

    A persistent catalog is required for later sessions to see the bucketing metadata.
    """

    lake: Lake
    segments: int = SEGMENTS

    def replace(
        self, name: str, df: DataFrame, table_schema: TableSchema | None
    ) -> int:
        """Overwrite the table. Without a declared schema, it is bucketed by its first column."""
        key = table_schema.distributed_by if table_schema else df.columns[0]
        write_distributed(
            df,
            _quote_identifier(name),
            self.lake.path("distributed", name),
            key,
            self.segments,
        )
        return self.read(name).count()

    def read(self, name: str) -> DataFrame:
        """Read the table."""
        return self.lake.spark.table(_quote_identifier(name))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def read_with_segments(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read bucketed ORC files using the schema of `like`, adding each file's bucket id as `segment_id`."""
    # Spark appends an underscore and the bucket id to the file name, before the extensions.
    bucket_id = F.substring_index(
        F.substring_index("_metadata.file_name", ".", 1), "_", -1
    ).cast("int")
    return spark.read.schema(like.schema).orc(path).withColumn("segment_id", bucket_id)


def warehouse_distributed_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write order facts and clients with the same bucketing, and report which segment holds each client's rows."""
    lake = Lake.trial(spark)

    def write_and_read_back(df: DataFrame, table_schema: TableSchema) -> DataFrame:
        df = df.select(table_schema.columns)
        table = f"{table_schema.name}_{uuid.uuid4().hex}"
        path = lake.path("distributed", table_schema.name)
        write_distributed(df, table, path, table_schema.distributed_by)
        # Clean up the trial run's catalog entry. The table is external, so its files are kept.
        spark.sql(f"DROP TABLE {table}")
        return read_with_segments(spark, path, like=df).select(
            "client_id", "segment_id"
        )

    clients = get_table_spec("clients").refine(
        read_table(spark, sf_dir, "shop_clients")
    )
    facts, dimension = run_in_parallel(
        spark,
        [
            lambda: write_and_read_back(read_lines(spark, sf_dir), FACT_ORDERS),
            lambda: write_and_read_back(clients, DIM_CLIENTS),
        ],
    )
    combined = facts.withColumn("is_fact", F.lit(True)).unionByName(
        dimension.withColumn("is_fact", F.lit(False))
    )
    return combined.groupBy("client_id", "segment_id").agg(
        F.count_if("is_fact").alias("fact_rows"),
        F.bool_or(~F.col("is_fact")).alias("in_dimension"),
    )
