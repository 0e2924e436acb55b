"""Frequent itemset mining with exact support counts for baskets of any size.

A small basket is stored as one row with a bounded-length array, so pair generation has a bounded cost per item.
A large basket is never collected into one row, and most of its pairs are never generated: a pair with a support
count of three is still found even if both items skip their two largest baskets. Each item's largest baskets are
therefore deferred, and only used to verify candidate pairs generated elsewhere. This is the
prefix filter of Chaudhuri, Ganti and Kaushik (ICDE 2006).
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import lookup, join_pair_attributes
from larder.operators.ordering import top_n_per_group
from larder.operators.sizing import repartition_if_small
from larder.session import get_shuffle_partitions
from larder.storage.scratch import materialize, materialize_and_count

SMALL_BASKET_ROWS = 256

_MAX_DEFERRED = 16


@dataclass(frozen=True)
class Baskets:
    """Baskets split by size. The `scope` columns, if any, identify independent groups of baskets."""

    small: DataFrame  # scope, basket, items (sorted)
    large: DataFrame | None  # scope, basket, item, size
    scope: tuple[str, ...]
    limit: int

    @classmethod
    def pack(cls, items: DataFrame, limit: int = SMALL_BASKET_ROWS) -> Self:
        """Build baskets from (basket, item) rows, which may contain duplicates. Any other columns form the scope."""
        scope = tuple(name for name in items.columns if name not in ("basket", "item"))
        basket_keys = [*scope, "basket"]
        sizes = items.groupBy(basket_keys).agg(F.count("*").alias("size"))
        oversized, oversized_count = materialize_and_count(
            sizes.filter(F.col("size") > limit)
        )
        large = None
        if oversized_count:
            large = materialize(
                lookup(items, oversized, basket_keys, "inner").distinct()
            )
            items = lookup(items, oversized, basket_keys, "left_anti")
        small = items.groupBy(basket_keys).agg(
            F.sort_array(F.collect_set("item")).alias("items")
        )
        return cls(materialize(small), large, scope, limit)

    def count(self) -> int:
        """Return the number of baskets."""
        large_count = (
            0
            if self.large is None
            else self.large.select(*self.scope, "basket").distinct().count()
        )
        return self.small.count() + large_count

    def item_counts(self) -> DataFrame:
        """Return each item with the number of `baskets` that contain it."""
        items = self.small.select(*self.scope, F.explode("items").alias("item"))
        if self.large is not None:
            items = items.unionByName(self.large.select(items.columns))
        return items.groupBy(items.columns).agg(F.count("*").alias("baskets"))

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return the pairs (a, b), a < b, whose support count (`together`) is at least `min_support`."""
        pairs = self._small_pairs().drop("basket")
        if self.large is None:
            return self._counted(pairs, min_support)
        defer_limit = min(min_support - 1, _MAX_DEFERRED)
        largest_first = [F.desc("size"), "basket"]
        deferred = materialize(
            top_n_per_group(
                self.large, [*self.scope, "item"], largest_first, defer_limit, "rank"
            )
        )
        active, active_count = materialize_and_count(
            self.large.join(deferred, [*self.scope, "basket", "item"], "left_anti")
        )
        if active_count:
            pairs = pairs.unionByName(self._tiled_pairs(active))
        (max_undercount,) = deferred.agg(F.zeroifnull(F.max("rank"))).first()
        return self._add_held_back(
            materialize(self._counted(pairs, min_support - max_undercount)),
            deferred,
            min_support,
        )

    def narrowed(self, pairs: DataFrame) -> Self:
        """Return projected baskets in which itemsets one item longer can be counted as pairs.

        The scope must be a string `prefix` column. For each pair (a, b) that a basket contains, b is added to
        the projected basket whose prefix is extended by a.
        """
        extended_prefix = F.concat(
            "prefix", F.col("a").cast("string"), F.lit(",")
        ).alias("prefix")
        small = (
            lookup(self._small_pairs(), pairs, self._pair, "left_semi")
            .groupBy(extended_prefix, "basket")
            .agg(F.sort_array(F.collect_list("b")).alias("items"))
            .filter(F.size("items") > 1)
        )
        if self.large is None:
            return Baskets(materialize(small), None, self.scope, self.limit)
        projected_items = self._large_holding(pairs).select(
            extended_prefix, "basket", F.col("b").alias("item")
        )
        repacked = self.pack(materialize(projected_items), self.limit)
        return Baskets(
            materialize(small).unionByName(repacked.small),
            repacked.large,
            self.scope,
            self.limit,
        )

    @property
    def _pair(self) -> list[str]:
        return [*self.scope, "a", "b"]

    def _counted(self, pairs: DataFrame, min_support: int) -> DataFrame:
        return (
            pairs.groupBy(self._pair)
            .agg(F.count("*").alias("together"))
            .filter(F.col("together") >= min_support)
        )

    def _small_pairs(self) -> DataFrame:
        left_items = repartition_if_small(self.small).select(
            "*", F.posexplode("items").alias("index", "a")
        )
        later_items = F.slice("items", F.col("index") + 2, self.limit)
        return left_items.select(
            *self.scope, "basket", "a", F.explode(later_items).alias("b")
        )

    def _tiled_pairs(self, items: DataFrame) -> DataFrame:
        """Generate pairs from large baskets' non-deferred items, splitting each basket into blocks for parallelism."""
        basket_keys = [*self.scope, "basket"]
        block_keys = [*self.scope, "basket", "block"]
        block_counts = items.groupBy(basket_keys).agg(
            F.ceil(F.count("*") / self.limit).alias("blocks")
        )
        with_block_counts = lookup(items, block_counts, basket_keys, "inner")
        left_items = with_block_counts.select(
            *basket_keys,
            F.col("item").alias("a"),
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        )
        right_blocks = with_block_counts.withColumn(
            "block", F.pmod(F.xxhash64("item"), "blocks")
        ).groupBy(block_keys)
        tiles = left_items.repartition(
            get_shuffle_partitions(items.sparkSession), *block_keys
        ).join(right_blocks.agg(F.collect_list("item").alias("items")), block_keys)
        return tiles.select(*self.scope, "a", F.explode("items").alias("b")).filter(
            F.col("a") < F.col("b")
        )

    def _add_held_back(
        self, candidates: DataFrame, deferred: DataFrame, min_support: int
    ) -> DataFrame:
        """Complete each candidate pair's support count by checking the baskets deferred for either item."""
        deferred_baskets = materialize(
            deferred.groupBy(*self.scope, "item").agg(
                F.collect_list("basket").alias("without")
            )
        )
        candidates = join_pair_attributes(
            candidates, deferred_baskets, "item", "left", self.scope
        )

        def build_probes(side: str, other_side: str) -> Column:
            """Build (basket, item) lookup keys to check for the other item in baskets deferred only for `side`."""
            baskets = F.array_except(f"without_{side}", f"without_{other_side}")
            return F.transform(
                baskets,
                lambda basket: F.struct(
                    basket.alias("basket"), F.col(other_side).alias("item")
                ),
            )

        both_deferred_count = F.zeroifnull(
            F.array_size(F.array_intersect("without_a", "without_b"))
        )
        viable_candidates = candidates.select(
            *self._pair,
            (F.col("together") + both_deferred_count).alias("sure"),
            F.concat(build_probes("a", "b"), build_probes("b", "a")).alias("open"),
        ).filter(F.col("sure") + F.zeroifnull(F.array_size("open")) >= min_support)
        probes = materialize(
            viable_candidates.select(*self._pair, "sure", F.inline_outer("open"))
        )
        return (
            lookup(probes, self.large, [*self.scope, "basket", "item"])
            .groupBy(self._pair)
            .agg((F.max("sure") + F.count("size")).alias("together"))
            .filter(F.col("together") >= min_support)
        )

    def _large_holding(self, pairs: DataFrame) -> DataFrame:
        """Join each pair to every large basket that contains it, joining on the less frequent item first."""
        counts = materialize(self.large.groupBy(*self.scope, "item").count())
        pairs = join_pair_attributes(pairs, counts, "item", "inner", self.scope)
        a_is_rarer = F.col("count_a") <= F.col("count_b")
        return (
            pairs.withColumn(
                "item", F.when(a_is_rarer, F.col("a")).otherwise(F.col("b"))
            )
            .join(self.large, [*self.scope, "item"])
            .withColumn("item", F.when(a_is_rarer, F.col("b")).otherwise(F.col("a")))
            .join(self.large, [*self.scope, "basket", "item"], "left_semi")
        )


def find_frequent_itemsets(
    items: DataFrame, min_support: int, limit: int = SMALL_BASKET_ROWS
) -> DataFrame:
    """Find every itemset of two or more items in at least `min_support` baskets, given (basket, item) rows.

    The output columns are `items` (ascending, comma-separated), `size` and `baskets`. Itemsets grow by one item
    per pass, and each pass reads only the basket items that formed a frequent itemset in the previous pass.
    """
    frequent_items = materialize(
        items.groupBy("item")
        .count()
        .filter(F.col("count") >= min_support)
        .select("item")
    )
    baskets = Baskets.pack(
        lookup(items, frequent_items, ["item"], "left_semi").withColumn(
            "prefix", F.lit("")
        ),
        limit,
    )
    itemsets_by_size = []
    for size in count(2):
        pairs, itemset_count = materialize_and_count(
            baskets.frequent_pairs(min_support)
        )
        itemset = F.concat("prefix", F.concat_ws(",", "a", "b"))
        itemsets_by_size.append(
            pairs.select(itemset, F.lit(size), "together").toDF(
                "items", "size", "baskets"
            )
        )
        # Apriori property: a frequent itemset one item longer needs size + 1 frequent subsets at this level.
        if itemset_count <= size:
            break
        baskets = baskets.narrowed(pairs)
    return reduce(DataFrame.unionByName, itemsets_by_size)
