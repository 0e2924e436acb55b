"""Classify and parse responses from the out-of-stock service.

A response is a row of (response_id, feed_id, ds, fetched_at, body). A document is a response whose
body is a JSON array, and its elements identify the products that were out of stock.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, NumericType, StructField, StructType

from larder.functions import json_text
from larder.functions.arrays import chunk_array
from larder.functions.day_folders import extract_day_from_path
from larder.functions.parsing import parse_as
from larder.operators.ordering import top_n_per_group
from larder.operators.sizing import rebalance

RESPONSE_SCHEMA = (
    "response_id bigint, feed_id bigint, ds date, fetched_at timestamp_ntz, body string"
)
HISTORY_SCHEMA = "feed_date date, product_id bigint, ds date"

ELEMENT_SCHEMA = StructType(
    [StructField("date", DateType()), StructField("product_id", LongType())]
)

DATA = "data"
MESSAGE = "message"
INVALID = "invalid"


def classify_body(body: Column) -> Column:
    """Classify a body as 'data', 'message' (a "no data" reply) or 'invalid'. Return null for a null body."""
    return (
        F.when(json_text.is_array(body), DATA)
        .when(json_text.is_object_with_key(body, "message"), MESSAGE)
        .when(body.isNotNull(), INVALID)
    )


def response_status(body: Column) -> Column:
    """Return the response status: 'data', 'no_data', 'invalid', or 'failed' if the body is null."""
    return (
        F.when(body.isNull(), "failed")
        .when(json_text.is_array(body), DATA)
        .when(json_text.is_object_with_key(body, "message"), "no_data")
        .otherwise(INVALID)
    )


def get_latest_responses(responses: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the most recently fetched response per feed, day and any `extra_keys`."""
    newest_first = [F.desc("fetched_at"), F.desc("response_id")]
    return top_n_per_group(
        responses, ["ds", "feed_id", *extra_keys], newest_first, 1, "_rank"
    ).drop("_rank")


def get_all_documents(responses: DataFrame) -> DataFrame:
    """Return all responses whose body is a JSON array, including superseded ones."""
    return responses.filter(json_text.is_array(F.col("body")))


def get_current_documents(responses: DataFrame) -> DataFrame:
    """Return the latest document per feed and day. A later error response does not supersede it."""
    return get_latest_responses(get_all_documents(responses))


def read_elements(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per element, parsed with `ELEMENT_SCHEMA`.

    The columns are response_id, ds, element_index, feed_date, product_id and, for an invalid element,
    its first validation error as `reason` and its JSON as `element`. An empty document yields one row with a
    null `element_index`, so that it can be counted. Large documents are chunked across multiple tasks.
    """
    key_columns = ["response_id", "ds"]
    arrays = documents.withColumn("values", json_text.parse_array_values(F.col("body")))
    exploded = (
        rebalance(arrays.select(*key_columns, F.inline(chunk_array(F.col("values")))))
        .select(
            *key_columns,
            "items_before",
            F.posexplode_outer(F.transform("items", _with_members)).alias(
                "index", "item"
            ),
        )
        .withColumn("element_index", F.col("items_before") + F.col("index"))
    )
    return _validate_elements(exploded)


def read_single_elements(raw_elements: DataFrame) -> DataFrame:
    """Like `read_elements`, but for pre-split documents: each `body` is the element at `element_index`."""
    parsed = raw_elements.withColumn(
        "value", json_text.parse_element_value(F.col("body"))
    )
    return _validate_elements(parsed.withColumn("item", _with_members(F.col("value"))))


def _with_members(value: Column) -> Column:
    return F.struct(
        value.alias("value"),
        json_text.members(value, ELEMENT_SCHEMA.names).alias("members"),
    )


def _validate_elements(exploded: DataFrame) -> DataFrame:
    value = F.col("item.value")
    members = F.col("item.members")
    typed_columns = {}
    reason = F.when(F.col("element_index").isNull(), None).when(
        ~json_text.is_object(value), "not_object"
    )
    for field in ELEMENT_SCHEMA:
        member = members[field.name]
        text = (
            member
            if isinstance(field.dataType, NumericType)
            else json_text.extract_string_value(member)
        )
        typed_columns[field.name] = parse_as(text, field.dataType)
        reason = reason.when(member.isNull(), f"{field.name}_missing")
        reason = reason.when(F.col(field.name).isNull(), f"{field.name}_invalid")

    validated = exploded.withColumns(typed_columns).withColumn("reason", reason)
    return validated.select(
        "response_id",
        "ds",
        "element_index",
        F.col("date").alias("feed_date"),
        "product_id",
        "reason",
        F.when(F.col("reason").isNotNull(), json_text.serialize_json(value)).alias(
            "element"
        ),
    )


def get_valid_elements(elements: DataFrame) -> DataFrame:
    """Return the valid elements as silver rows of (feed_date, product_id, ds), without deduplicating."""
    valid = elements.filter(
        F.col("element_index").isNotNull() & F.col("reason").isNull()
    )
    return valid.select("feed_date", "product_id", "ds")


def get_invalid_elements(elements: DataFrame) -> DataFrame:
    """Return the position, rejection reason and JSON text of each invalid element."""
    invalid = elements.filter(F.col("reason").isNotNull())
    return invalid.select("response_id", "ds", "element_index", "reason", "element")


def responses_from_files(files: DataFrame, feed_id: int) -> DataFrame:
    """Convert one feed's raw `Y/Y_M/Y_M_D/NAME.json` files, including error files, to responses."""
    responses = files.filter(
        F.col("file_path").rlike(r"\A(?:[^/]+/){3}[^/]+\.json\z")
    ).select(
        F.xxhash64(F.lit(feed_id), "file_path", "modified_at").alias("response_id"),
        F.lit(feed_id).cast("bigint").alias("feed_id"),
        extract_day_from_path(F.concat(F.lit(f"{feed_id}/"), "file_path")).alias("ds"),
        F.convert_timezone(None, F.lit("UTC"), "modified_at").alias("fetched_at"),
        F.col("file_text").alias("body"),
    )
    return responses.filter(F.col("ds").isNotNull())
