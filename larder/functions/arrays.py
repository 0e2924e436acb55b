"""Split large arrays into chunks so their elements can be processed in parallel."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_SIZE = 500


def chunk_array(array: Column, skip: int = 0) -> Column:
    """Drop the first `skip` elements and chunk the rest into structs of an offset (`items_before`) and `items`.

    If no elements remain, return one empty chunk so the row is not dropped on explode.
    """

    def build_chunk(offset: Column) -> Column:
        return F.struct(
            offset.alias("items_before"),
            F.slice(array, offset + skip + 1, CHUNK_SIZE).alias("items"),
        )

    last_offset = F.greatest(F.size(array) - skip - 1, F.lit(0))
    return F.transform(
        F.sequence(F.lit(0), last_offset, F.lit(CHUNK_SIZE)), build_chunk
    )
