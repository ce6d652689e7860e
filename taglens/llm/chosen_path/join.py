"""Distributed Chosen Path join: traverse the trees until every node fits in a single task.

Node sizes are computed without the text, which is shuffled only for documents that share a node
with another group. Oversized nodes are split into tiles. Documents are linked within each tile
before descending further, so a large cluster of near-duplicates collapses into one group and its
nodes can be skipped.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from taglens.functions.batches import explode_lists, to_lists
from taglens.llm.arrays import group_indices, text_batches
from taglens.llm.chosen_path.forest import (
    LEVELS_PER_PASS,
    MAX_DEPTH,
    ChosenPathForest,
    shingle_sets,
)
from taglens.llm.chosen_path.search import NodeSearch
from taglens.llm.corpus import document_texts
from taglens.operators.buckets import bucket_count, apply_per_bucket
from taglens.operators.components import connected_components
from taglens.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    shuffle_cleanup_scope,
)

TILES_PER_BUCKET = 4
# Fixed per-document cost, measured in shingles and added to the document's shingle count.
DOCUMENT_OVERHEAD = 32
# Minimum tile capacity in documents, regardless of document length.
MIN_TILE_DOCUMENTS = 8

# Each row is either an edge between two groups or a document with its `nodes` for the next pass.
SEARCH_RESULT_SCHEMA = (
    "doc_id long, linked_to long, n_shingles long, text string, nodes array<long>"
)


def _sketch_documents(
    texts: DataFrame, forest: ChosenPathForest, shingle_words: int
) -> DataFrame:
    """Compute each document's shingle count, 128-bit shingle set digest and first-pass nodes."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            sizes = np.array([len(shingles) for shingles in sets])
            nonempty_sets = [shingles for shingles in sets if len(shingles)]
            nodes = (
                forest.top_nodes(nonempty_sets)
                if nonempty_sets
                else np.empty((0, 0), np.int64)
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "nodes": to_lists(nodes.ravel(), (sizes > 0) * nodes.shape[1]),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, n_shingles long, digest binary, nodes array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _explode_node_members(docs: DataFrame, tile_shingles: int) -> DataFrame:
    """Explode to one row per document and node, weighted by the tile capacity the document uses."""
    doc_cost = (col("n_shingles") + DOCUMENT_OVERHEAD).cast("long")
    weight = least(doc_cost, lit(max(1, tile_shingles // MIN_TILE_DOCUMENTS))).alias(
        "weight"
    )
    return docs.select("doc_id", "group", weight, explode("nodes").alias("node"))


def _plan_active_nodes(
    members: DataFrame, tile_shingles: int, is_deepest: bool
) -> DataFrame:
    """Build a tiling plan for each node that contains more than one group.

    Only pairs with a member outside the node's largest group (`main`) can add an edge. If those
    members fit in one tile, they are replicated to every slice and the node completes in this pass
    (`finishes`). At maximum depth they are always replicated, in as many chunks (`n_parties`) as
    needed.
    """
    group_stats = members.groupBy("node", "group").agg(
        F.sum("weight").alias("weight"), F.min("doc_id").alias("pivot")
    )
    n_chunks = ceil((F.sum("weight") - F.max("weight")) / tile_shingles)
    return (
        group_stats.groupBy("node")
        .agg(
            F.min("pivot").alias("pivot"),
            max_by("group", "weight").alias("main"),
            ceil(F.sum("weight") / tile_shingles).alias("n_slices"),
            n_chunks.alias("n_parties"),
        )
        .where("n_parties > 0")
        .withColumn("finishes", (col("n_parties") == 1) | lit(is_deepest))
        .withColumn("n_parties", expr("if(finishes, n_parties, 1)"))
        # Round up to a power of two so similarly sized nodes can share a copy of a document's text.
        .withColumn("n_slices", expr("shiftleft(1L, int(ceil(log2(n_slices))))"))
    )


def _assign_tiles() -> Column:
    """Return the tile ids for each node member.

    In an unfinished node, only the pivot is replicated, to connect the slices.
    """
    n_slices = col("n_slices")
    n_chunks = col("n_parties")
    slice_id = pmod(xxhash64("doc_id", "pivot"), n_slices)
    chunk_id = pmod(xxhash64("doc_id"), n_chunks)
    slice_tiles = sequence(slice_id, n_slices * n_chunks - 1, n_slices)
    replica_tiles = sequence(chunk_id * n_slices, (chunk_id + 1) * n_slices - 1)
    should_replicate = expr(
        "n_slices > 1 AND if(finishes, group != main, doc_id = pivot)"
    )
    return when(should_replicate, array_union(slice_tiles, replica_tiles)).otherwise(
        slice_tiles
    )


def _assign_blocks(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign documents to blocks, returning one row per document and block.

    Nodes with the same pivot and slice count share blocks, so each text is sent once per block.
    """
    return (
        members.join(nodes, "node")
        .withColumn("tile", explode(_assign_tiles()))
        .withColumn("block", xxhash64("pivot", "n_slices", "tile"))
        .groupBy("doc_id", "group", "weight", "block")
        .agg(collect_list(struct("node", "finishes")).alias("nodes"))
    )


def _search_tiles(
    bucketed_docs: DataFrame, forest: ChosenPathForest, shingle_words: int, depth: int
) -> DataFrame:
    """Find edges in each tile and route the documents of unfinished nodes to deeper nodes."""
    schema = to_arrow_schema(StructType.fromDDL(SEARCH_RESULT_SCHEMA))

    def search_bucket(bucket: pa.Table) -> pa.Table:
        (rows,) = bucket.sort_by("doc_id").combine_chunks().to_batches()
        sets_by_batch = (
            shingle_sets(batch["text"], shingle_words) for batch in text_batches([rows])
        )
        sets = [shingles for batch_sets in sets_by_batch for shingles in batch_sets]
        row_indices, nodes = explode_lists(rows["nodes"])
        node_ids = nodes.field("node").to_numpy()
        is_final_pass = np.asarray(nodes.field("finishes"))
        searcher = NodeSearch(forest, sets, rows["group"].to_numpy())
        next_nodes: dict[int, list[int]] = {}
        for indices in group_indices(node_ids):
            node, members = int(node_ids[indices[0]]), row_indices[indices]
            searcher.search(members, node, depth)
            if not is_final_pass[indices[0]]:
                descendants = forest.descend(
                    [sets[idx] for idx in members], [node], LEVELS_PER_PASS
                )
                for member, children in zip(members.tolist(), descendants.tolist()):
                    next_nodes.setdefault(member, []).extend(children)
        edges = [
            {"doc_id": high, "linked_to": low} for high, low in zip(*searcher.links())
        ]
        pending_docs = (
            rows.select(["doc_id", "text"])
            .take(np.fromiter(next_nodes, np.int64))
            .to_pylist()
        )
        for doc, (member, children) in zip(pending_docs, next_nodes.items()):
            doc.update(n_shingles=len(sets[member]), nodes=children)
        return pa.Table.from_pylist(edges + pending_docs, schema)

    return apply_per_bucket(bucketed_docs, search_bucket, SEARCH_RESULT_SCHEMA)


def _link_similar_documents(
    texts: DataFrame,
    distinct_docs: DataFrame,
    forest: ChosenPathForest,
    shingle_words: int,
    tile_shingles: int,
) -> DataFrame:
    """Return (high, low) edges from each linked distinct document to the minimum id in its group."""
    spark = texts.sparkSession
    edges = spark.range(0).selectExpr("id AS high", "id AS low")
    members = _explode_node_members(
        distinct_docs.withColumn("group", col("doc_id")), tile_shingles
    )
    to_release = []
    for depth in range(LEVELS_PER_PASS, MAX_DEPTH + 1, LEVELS_PER_PASS):
        active_nodes = _plan_active_nodes(
            members, tile_shingles, is_deepest=depth == MAX_DEPTH
        )
        nodes, n_active, n_unfinished = materialize_with_metrics(
            active_nodes, "count(*)", "count_if(NOT finishes)"
        )
        to_release.append(nodes)
        if not n_active:
            break
        blocks, total_weight = materialize_with_metrics(
            _assign_blocks(members, nodes), "sum(weight)"
        )
        n_buckets = bucket_count(spark, total_weight, TILES_PER_BUCKET * tile_shingles)
        bucket = pmod("block", lit(n_buckets)).cast("int").alias("bucket")
        bucketed_docs = blocks.join(texts, "doc_id").select(
            bucket, "doc_id", "group", "nodes", "text"
        )
        results, n_edges = materialize_with_metrics(
            _search_tiles(bucketed_docs, forest, shingle_words, depth),
            "count(linked_to)",
        )
        release(blocks, *to_release)
        to_release = [results]
        if n_edges:
            new_edges = results.where("linked_to IS NOT NULL").select(
                "doc_id", "linked_to"
            )
            edges = connected_components(edges.union(new_edges))
        if not n_unfinished:
            break
        pending_docs = results.where("linked_to IS NULL")
        texts = pending_docs.select("doc_id", "text").distinct()
        members = _explode_node_members(
            _with_groups(pending_docs.drop("text"), edges), tile_shingles
        ).distinct()
    release(*to_release)
    return edges


def _with_groups(docs: DataFrame, edges: DataFrame) -> DataFrame:
    joined = docs.join(edges.withColumnRenamed("high", "doc_id"), "doc_id", "left")
    return joined.withColumn("group", coalesce("low", "doc_id"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    seed: int = 42,
    tile_shingles: int = 250_000,
) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least `threshold`.

    Each document is represented by its distinct shingles of `shingle_words` words, after ASCII
    lowercasing; a shorter text produces a single shingle. Every edge is verified on the full sets.
    Pairs exactly at the threshold are found with probability at least `recall`, more similar pairs
    with higher probability, and identical sets always. Each task receives at most roughly
    `tile_shingles` shingles per node.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id` (the minimum id in its
    component) and `kept` (whether `doc_id` equals `component_id`). Null, empty or blank texts have
    no shingles and never match. Input rows are deduplicated by id.
    """
    forest = ChosenPathForest(threshold, recall, seed)
    with shuffle_cleanup_scope(docs.sparkSession):
        texts = document_texts(docs)
        sketches = materialize(_sketch_documents(texts, forest, shingle_words))
        distinct_docs = materialize(
            sketches.where("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(F.min("doc_id").alias("doc_id"), first("nodes").alias("nodes"))
        )
        edges = _link_similar_documents(
            texts, distinct_docs, forest, shingle_words, tile_shingles
        )
        groups = _with_groups(distinct_docs, edges).select("digest", "group")
        result = materialize(
            sketches.join(groups, "digest", "left")
            .selectExpr(
                "doc_id", "n_shingles", "coalesce(group, doc_id) AS component_id"
            )
            .withColumn("kept", expr("doc_id = component_id"))
        )
    release(sketches, distinct_docs)
    return result
