"""Market basket analysis. An order's basket is the set of its distinct products."""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    try_divide,
)

from quayside.operators.frames import summarise, total
from quayside.operators.joins import lookup
from quayside.operators.skew import DEFAULT_ROWS_PER_TASK, ROWS_PER_TASK
from quayside.runtime import run_concurrently, materialise, get_shuffle_partitions

# Orders with more lines than this are "wide". Also the approximate maximum of products per row.
TILE_SIZE = 64

_BASKET_ITEM_KEY = ["order_id", "product_id"]
_PAIR_KEY = ["product_a", "product_b"]
_TILE_KEY = ["order_id", "tile"]


def frequent_pairs(lines: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return the product pairs that occur in at least ``min_baskets`` baskets, with their lift.

    A wholesale basket has millions of pairs, nearly all infrequent. To avoid enumerating them,
    this uses the prefix filter of Chaudhuri, Ganti and Kaushik (ICDE 2006): each product defers
    its ``min_baskets - 1`` widest baskets. A frequent pair must still occur in a basket that
    neither product defers, so only those candidates are checked against the deferred baskets.
    The counts are exact.

    Deferring one basket fewer per product means a frequent pair is generated at least twice. The
    many pairs generated only once can then be pruned right after aggregation, before any join.
    """
    narrow, wide = _split_baskets_by_size(lines.select(*_BASKET_ITEM_KEY).dropna())
    widest_first = Window.partitionBy("product_id").orderBy(desc("lines"), "order_id")
    ranked = wide.withColumn("rank", F.rank().over(widest_first))

    narrow_basket_count, narrow_pair_count = narrow.agg(
        count("*"), _total_pair_count(F.size("products"))
    ).first()
    defer_options = [max(0, min_baskets - 1), max(0, min_baskets - 2)]
    wide_basket_count, wide_pair_counts = _measure_wide_baskets(
        wide, ranked, defer_options
    )

    def max_shuffle_rows(defer_count: int) -> float:
        # Each generated pair is shuffled once; pairs that survive pruning are shuffled twice more.
        return (narrow_pair_count + wide_pair_counts[defer_count]) * (
            1 + 2 / max(1, min_baskets - defer_count)
        )

    defer_count = min(defer_options, key=max_shuffle_rows)
    deferred_items = ranked.filter(col("rank") <= defer_count)
    prefix_items = wide.join(deferred_items, _BASKET_ITEM_KEY, "left_anti")
    pairs = _explode_pairs(narrow).union(
        _explode_pairs_by_tile(
            prefix_items, wide_basket_count + wide_pair_counts[defer_count]
        )
    )

    basket_items = wide.select("product_id").union(narrow.select(explode("products")))
    deferred_baskets = summarise(
        deferred_items, ["product_id"], held=collect_list("order_id")
    )
    products = (
        summarise(basket_items, ["product_id"], orders=count("*"))
        .filter(col("orders") >= min_baskets)
        .join(deferred_baskets, "product_id", "left")
        .select("product_id", "orders", coalesce("held", array()))
    )
    candidates = (
        summarise(pairs, _PAIR_KEY, found=count("*"))
        .filter(col("found") + defer_count >= min_baskets)
        .join(products.toDF("product_a", "a_orders", "a_held"), "product_a")
        .join(products.toDF("product_b", "b_orders", "b_held"), "product_b")
        .filter(col("found") + least(F.size("a_held"), F.size("b_held")) >= min_baskets)
    )
    pair_counts = _add_deferred_counts(materialise(candidates), wide)

    total_baskets = narrow_basket_count + wide_basket_count
    lift_denominator = col("a_orders").cast("double") * col("b_orders")
    lift = col("pair_orders").cast("double") * total_baskets / lift_denominator
    return pair_counts.filter(col("pair_orders") >= min_baskets).select(
        *_PAIR_KEY, "pair_orders", "a_orders", "b_orders", lift.alias("lift")
    )


def frequent_itemsets(
    lines: DataFrame, min_support: Fraction = Fraction(1, 200), min_baskets: int = 5
) -> DataFrame:
    """Return the itemsets that meet both the ``min_support`` and ``min_baskets`` thresholds.

    Products with too few lines are filtered out before baskets are collected. This bounds the
    size of any basket by the mean number of lines per order divided by ``min_support``.
    """
    lines = lines.select(*_BASKET_ITEM_KEY).dropna()
    total_baskets = lines.select("order_id").distinct().count()
    min_count = max(min_baskets, ceil(total_baskets * min_support))
    frequent_products = (
        lines.groupBy("product_id").count().filter(col("count") >= min_count)
    )
    frequent_lines = lookup(lines, frequent_products, "product_id", "left_semi")
    items_by_order = summarise(
        frequent_lines, ["order_id"], items=collect_set("product_id")
    )
    baskets = materialise(items_by_order.select("items"))
    if (basket_count := baskets.count()) < min_count:
        itemsets = baskets.limit(0).withColumn("freq", lit(0).cast("bigint"))
    else:
        # FPGrowth rounds minSupport up to a count; subtract 0.5 to avoid floating-point error.
        num_partitions = get_shuffle_partitions(lines.sparkSession)
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / basket_count, numPartitions=num_partitions
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.select(
        sort_array("items").alias("product_ids"),
        F.size("items").alias("set_size"),
        col("freq").alias("order_count"),
        try_divide("freq", lit(total_baskets)).alias("support"),
    )


def _split_baskets_by_size(lines: DataFrame) -> list[DataFrame]:
    """Return narrow baskets as ``products`` arrays and wide baskets as one row per product."""
    sizes = summarise(lines, ["order_id"], lines=count("*"))
    lines_with_size = lookup(
        lines, materialise(sizes.filter(col("lines") > TILE_SIZE)), "order_id"
    )
    is_wide = col("lines").isNotNull()
    narrow = summarise(
        lines_with_size.filter(~is_wide),
        ["order_id"],
        products=collect_set("product_id"),
    )
    splits = narrow.select("products"), lines_with_size.filter(is_wide).distinct()
    return run_concurrently(
        lines.sparkSession, (partial(materialise, df) for df in splits)
    )


def _measure_wide_baskets(
    wide: DataFrame, ranked: DataFrame, defer_options: list[int]
) -> tuple[int, dict[int, float]]:
    """Count the wide baskets and the pairs they would generate for each of ``defer_options``."""
    rank = col("rank")
    deferred_items = ranked.filter(rank <= max(defer_options)).select(
        "order_id", "rank"
    )
    combined = wide.select("order_id").unionByName(
        deferred_items, allowMissingColumns=True
    )
    size = count_if(rank.isNull())
    remaining_sizes = {
        f"left_{defer_count}": size - count_if(rank <= defer_count)
        for defer_count in defer_options
    }
    pair_count_exprs = (
        _total_pair_count(col(f"left_{defer_count}")) for defer_count in defer_options
    )
    basket_count, *pair_counts = (
        summarise(combined, ["order_id"], **remaining_sizes)
        .agg(count("*"), *pair_count_exprs)
        .first()
    )
    return basket_count, dict(zip(defer_options, pair_counts))


def _total_pair_count(basket_size: Column) -> Column:
    return total(basket_size / 2 * (basket_size - 1))


def _explode_pairs(baskets: DataFrame) -> DataFrame:
    exploded = baskets.select("products", posexplode("products").alias("index", "one"))
    following_products = F.slice("products", col("index") + 2, F.size("products"))
    return _normalize_pairs(
        exploded.select("one", explode(following_products).alias("other"))
    )


def _explode_pairs_by_tile(basket_items: DataFrame, estimated_rows: float) -> DataFrame:
    """Generate each basket's product pairs, splitting baskets into tiles for parallelism.

    Small tiles explode into many pairs, so the partition count is based on ``estimated_rows``
    (baskets plus pairs) rather than on input size.
    """
    rows_per_task = int(
        basket_items.sparkSession.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK))
    )
    num_partitions = max(1, ceil(estimated_rows / rows_per_task))
    tile_counts = summarise(
        basket_items, ["order_id"], tiles=F.ceil(count("*") / TILE_SIZE)
    )
    tile = pmod(F.hash("product_id"), "tiles").alias("tile")
    items_with_tile_count = lookup(basket_items, tile_counts, "order_id", "inner")
    repartitioned = items_with_tile_count.select(*_BASKET_ITEM_KEY, tile).repartition(
        num_partitions, *_TILE_KEY
    )
    tiles = summarise(repartitioned, _TILE_KEY, products=collect_list("product_id"))
    earlier_tiles = explode(sequence(lit(0), col("tile") - 1))
    cross_tile_pairs = (
        tiles.filter(col("tile") > 0)
        .select(
            "order_id", earlier_tiles.alias("tile"), col("products").alias("visiting")
        )
        .repartition(num_partitions, *_TILE_KEY)
        .join(tiles.hint("shuffle_merge"), _TILE_KEY)
        .select("visiting", explode("products").alias("one"))
        .select("one", explode("visiting").alias("other"))
    )
    return _explode_pairs(tiles).union(_normalize_pairs(cross_tile_pairs))


def _normalize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(least("one", "other"), greatest("one", "other")).toDF(
        *_PAIR_KEY
    )


def _add_deferred_counts(candidates: DataFrame, wide: DataFrame) -> DataFrame:
    """Add co-occurrences in deferred baskets to each candidate pair's count.

    A product is always in the baskets it deferred, so only the other product needs a lookup.
    """
    key = [*_PAIR_KEY, "a_orders", "b_orders"]
    deferred_by_both = F.size(array_intersect("a_held", "b_held"))
    partial_counts = candidates.select(
        *key, (col("found") + deferred_by_both).alias("found")
    )
    for product_col, own_deferred_col, other_deferred_col in (
        ("product_a", "a_held", "b_held"),
        ("product_b", "b_held", "a_held"),
    ):
        probes = candidates.select(
            *key,
            explode(array_except(other_deferred_col, own_deferred_col)).alias(
                "order_id"
            ),
        )
        basket_items = wide.withColumnRenamed("product_id", product_col)
        matches = probes.join(basket_items, ["order_id", product_col], "left_semi")
        partial_counts = partial_counts.union(matches.select(*key, lit(1)))
    return summarise(partial_counts, key, pair_orders=F.sum("found"))
