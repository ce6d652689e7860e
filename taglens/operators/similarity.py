"""Nearest-neighbour search for classes, tags and pictures.

There are few classes, so their search is exact: each task multiplies two tiles of class vectors and
emits only the top-k neighbours per vector, which avoids materializing every pair as a row. Tags and
pictures grow with the data, so they use the approximate search in `neighbours`.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    collect_set,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    lit,
    rint,
    struct,
)

from taglens.defaults import MIN_DISPLAY_SCORE
from taglens.functions.batches import (
    explode_lists,
    list_lengths,
    sparse_product,
    top_k_positive,
)
from taglens.operators.affinity import tag_class_counts
from taglens.operators.archive import classes_above_threshold, with_total_marker
from taglens.operators.neighbours import Neighbours, nearest_neighbours
from taglens.operators.salting import HotKeys
from taglens.session import shuffle_partitions
from taglens.sources.scratch import broadcast_if_small, materialize

# Round similarities when ranking so that floating-point summation order cannot affect ranks.
RANK_DECIMALS = 9

PROFILES_PER_TILE = 1024
TAGS_PER_PAGE = 256


def build_unit_vectors(entries: DataFrame) -> DataFrame:
    """Build L2-normalized (node, dims, weights) from (node, dim, weight) rows with weight > 0."""
    return (
        entries.groupBy("node")
        .agg(
            expr(
                "sort_array(collect_list(struct(dim, double(weight) AS weight))) AS entries"
            ),
            expr("sqrt(sum(pow(weight, 2))) AS norm"),
        )
        .selectExpr(
            "node",
            "entries.dim AS dims",
            "transform(entries.weight, w -> w / norm) AS weights",
        )
    )


def _cosine_similarities(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
    """Compute pairwise dot products between two tiles of unit vectors."""
    left_dims, (right_rows, right_dims) = left["dims"].flatten(), explode_lists(
        right["dims"]
    )
    dims, dim_idx = np.unique(
        np.concatenate([left_dims, right_dims]), return_inverse=True
    )
    dense = np.zeros((len(dims), right.num_rows))
    dense[dim_idx[len(left_dims) :], right_rows] = right["weights"].flatten()
    weights = left["weights"].flatten().to_numpy()
    return sparse_product(
        list_lengths(left["dims"]), dim_idx[: len(left_dims)], weights, dense
    )


def _top_k_neighbours(
    cosines: np.ndarray, nodes: pa.Array, candidates: pa.Array, k: int
) -> pa.Table:
    row, _, col = top_k_positive(cosines, k, RANK_DECIMALS)
    return pa.table(
        {
            "node": nodes.take(row),
            "neighbour": candidates.take(col),
            "cosine": cosines[row, col],
        }
    )


def nearest_by_cosine(vectors: DataFrame, k: int) -> DataFrame:
    """Return (node, neighbour, cosine, rank) for the `k` nearest vectors that share a block.

    `vectors` must be materialized, with one row per vector and `block` it belongs to. Only positive
    similarities are kept, and ties are broken by descending neighbour id.
    """

    def compare_tiles(table: pa.Table) -> pa.Table:
        sorted_table = table.sort_by([("tile", "ascending"), ("node", "descending")])
        batch = pa.concat_batches(sorted_table.to_batches())
        tiles = batch["tile"].to_numpy()
        n_left = int(np.count_nonzero(tiles == tiles[0]))
        left = batch.slice(0, n_left)
        right = batch.slice(n_left)
        if right.num_rows:
            cosines = _cosine_similarities(left, right)
            forward = _top_k_neighbours(cosines, left["node"], right["node"], k)
            return pa.concat_tables(
                [forward, _top_k_neighbours(cosines.T, right["node"], left["node"], k)]
            )
        upper = np.triu(_cosine_similarities(left, left), 1)
        return _top_k_neighbours(upper + upper.T, left["node"], left["node"], k)

    tile_counts = vectors.groupBy("block").agg(
        expr(f"int(ceil(count(*) / {PROFILES_PER_TILE})) AS n_tiles")
    )
    replicated = (
        vectors.join(broadcast_if_small(tile_counts), "block")
        .selectExpr(
            "*",
            "pmod(hash(node), n_tiles) AS tile",
            "explode(sequence(0, n_tiles - 1))",
        )
        .selectExpr(
            "*", "least(tile, col) AS low_tile", "greatest(tile, col) AS high_tile"
        )
        .drop("col", "n_tiles")
    )
    # This stage is CPU-bound, so fix the partition count to stop AQE from coalescing by size.
    n_partitions = shuffle_partitions(vectors.sparkSession)
    tile_pair_keys = ["block", "low_tile", "high_tile"]
    node_type = vectors.schema["node"].dataType.simpleString()
    order_by = [rint(F.col("cosine") * 10**RANK_DECIMALS).desc(), desc("neighbour")]
    # A pair appears once per shared block. Use dense_rank so that duplicates share one rank.
    return (
        replicated.repartition(n_partitions, *tile_pair_keys)
        .groupBy(*tile_pair_keys)
        .applyInArrow(
            compare_tiles, f"node {node_type}, neighbour {node_type}, cosine double"
        )
        .withColumn(
            "rank", dense_rank().over(Window.partitionBy("node").orderBy(*order_by))
        )
        .filter(F.col("rank") <= k)
        .groupBy("node", "neighbour")
        .agg(F.max("cosine").alias("cosine"), F.min("rank").alias("rank"))
    )


def similar_classes(labelled: DataFrame, k: int) -> DataFrame:
    """Find each class's exact `k` nearest classes using TF-IDF vectors of `labelled_tag_sets`."""
    counts = materialize(
        labelled.select(
            "class_id", explode(with_total_marker("tag_ids")).alias("tag_id")
        )
        .groupBy("tag_id", "class_id")
        .agg(count("*").alias("n_both"))
    )
    entries = (
        counts.filter("tag_id IS NOT NULL")
        .withColumn("n_tag", F.sum("n_both").over(Window.partitionBy("tag_id")))
        .withColumn(
            "n", counts.filter("tag_id IS NULL").select(F.sum("n_both")).scalar()
        )
        .filter("n_tag < n")
        .selectExpr(
            "class_id AS node", "tag_id AS dim", "n_both * ln(n / n_tag) AS weight"
        )
    )
    vectors = materialize(build_unit_vectors(entries).withColumn("block", lit(0)))
    return nearest_by_cosine(vectors, k).selectExpr(
        "node AS class_id", "rank", "neighbour AS other_class", "cosine"
    )


def similar_tags(
    tags: DataFrame,
    scores: DataFrame,
    k: int,
    min_photos: int = 5,
    min_score: float = MIN_DISPLAY_SCORE,
    min_recall: float = 0.95,
) -> DataFrame:
    """Return (tag, neighbour, cosine) for tags whose photos have similar predicted classes.

    The search is approximate and runs until recall on a sample of tags reaches `min_recall`.
    The returned cosine similarities are always exact.
    """
    entries = (
        tag_class_counts(tags, classes_above_threshold(scores, min_score))
        .filter(F.col("n_tag") >= min_photos)
        .selectExpr("tag AS node", "class_id AS dim", "n_both AS weight")
    )
    knn = nearest_neighbours(
        build_unit_vectors(entries), k, min_recall=min_recall, on_sphere=True
    )
    cosines = knn.pairs.selectExpr(
        "node AS tag", "neighbour", "1 - squared / 2 AS cosine"
    )
    # Floating-point error can give vectors with no class in common a tiny nonzero similarity.
    return cosines.filter("cosine > 1e-13")


def similar_pictures(
    features: DataFrame, k: int, min_recall: float = 0.95
) -> Neighbours:
    """Run a k-NN search on (path, features) rows. Pairs include `neighbour_path` and `distance`."""
    vectors = features.selectExpr("path AS node", "features AS weights")
    knn = nearest_neighbours(vectors, k, min_recall=min_recall)
    columns = (
        "node AS path",
        "rank",
        "neighbour AS neighbour_path",
        "sqrt(squared) AS distance",
    )
    return knn._replace(pairs=knn.pairs.selectExpr(*columns))


def _compare_pages(sized_pairs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each `pair` with a partial `n_shared_tags` per pair of pages that could share a tag.

    `n` and `other_n` are the page counts of the two items. Tags of the item with fewer pages are
    rehashed and shuffled to the matching pages of the other item.
    """
    sides = "if(n <= other_n, array(item_id, other_item), array(other_item, item_id))"
    tag_to_page = "tag -> pmod(hash(tag), n)"
    return (
        sized_pairs.selectExpr(
            *("pair", f"{sides}[0] AS smaller", f"{sides}[1] AS larger"),
            "explode(sequence(0, least(n, other_n) - 1)) AS page",
            "greatest(n, other_n) AS n",
        )
        .join(pages.toDF("smaller", "page", "tags"), ["smaller", "page"], "left")
        .withColumn(
            "page",
            expr(f"explode_outer(array_distinct(transform(tags, {tag_to_page})))"),
        )
        .selectExpr(
            "pair", "larger", "page", f"filter(tags, {tag_to_page} = page) AS sent"
        )
        # Rows with no tags to compare can join any page, so spread them by hash to avoid skew.
        .withColumn("page", expr("coalesce(page, hash(pair.item_id, pair.other_item))"))
        .join(pages.toDF("larger", "page", "tags"), ["larger", "page"], "left")
        .selectExpr(
            "pair.*", "bigint(array_size(array_intersect(sent, tags))) AS n_shared_tags"
        )
    )


def count_shared_tags(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `n_shared_tags` to (item_id, other_item) pairs using the (item_id, tag) rows in `lines`.

    Each item's tags are collected into an array, called a *page*. Items with many tags or pairs are
    salted across several pages without replicating the other item's tags. Only pairs involving
    these hot items need their partial counts summed and joined back.
    """
    keys = ["item_id", "other_item"]
    tags = lines.select("item_id", "tag")
    occurrences = tags.select("item_id").union(pairs.select(explode(array(*keys))))
    hot_keys = HotKeys(occurrences, "item_id", TAGS_PER_PAGE, eager=True)
    pages = (
        hot_keys.salt(tags, "tag").groupBy("item_id", "salt").agg(collect_set("tag"))
    )
    # Sort-merge joins reuse the aggregation's partitioning, so the tags are grouped only once.
    pages = pages.hint("merge")
    sized_pairs = (
        pairs.selectExpr(*keys, "struct(*) AS pair")
        .join(broadcast(hot_keys.slices.toDF("item_id", "n")), "item_id", "left")
        .join(
            broadcast(hot_keys.slices.toDF("other_item", "other_n")),
            "other_item",
            "left",
        )
        .fillna({"n": 1, "other_n": 1})
    )
    regular = sized_pairs.filter("n + other_n = 2")
    skewed = sized_pairs.filter("n + other_n > 2")
    distinct_skewed = skewed.drop("pair").distinct().withColumn("pair", struct(*keys))
    total = F.sum("n_shared_tags").alias("n_shared_tags")
    # AQE can apply skew join handling to a hot pair only if the totals have their own shuffle.
    pair_totals = (
        _compare_pages(distinct_skewed, pages)
        .groupBy(keys)
        .agg(total)
        .hint("rebalance")
    )
    skewed_counts = skewed.select("pair.*").join(pair_totals, keys, "left")
    return skewed_counts.unionByName(_compare_pages(regular, pages)).fillna(
        {"n_shared_tags": 0}
    )
