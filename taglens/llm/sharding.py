"""Assign documents to shards by weighted rendezvous hashing over a region/rack/shard tree.

Each level selects a child as in CRUSH straw buckets (Weil et al., 2006): every child draws an
exponential arrival time from a hash of the row's key and its own path, with its weight as the rate,
and the earliest is selected. A child's draw is independent of its siblings, so when weights change,
a row can only move out of a subtree that lost weight or into one that gained weight.

A shard may also be *vacant*: planned but not yet provisioned, or drained. It still takes part in
the draw, so that no other draw changes, but receives no rows. The earliest child inherits its
parent's time and its siblings keep their offsets from it, which gives every shard an independent
exponential time; a row is assigned to the earliest active shard. Activating or draining a shard
therefore only moves rows into or out of that shard.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    count,
    expr,
    flatten,
    from_json,
    inline,
    lit,
    log,
    nullif,
    octet_length,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from taglens.defaults import SEED
from taglens.llm.corpus import document_texts, unpack_carried
from taglens.sources.scratch import broadcast_if_small
from taglens.sources.store import Store

LEVELS = ("region", "rack", "shard")

# The children of each node in a level. `node` is the child's index in the next level's array.
CHILDREN_TYPE = "array<array<struct<node: int, id: int, weight: double, is_open: boolean, is_full: boolean>>>"

# A document's size is the byte length of its text plus that of its id.
ID_BYTES = 8


class Shard(NamedTuple):
    """A leaf of the tree. Shard ids are unique across the tree, and rack ids within a region."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0
    is_vacant: bool = False


class ShardTree:
    """A region/rack/shard hierarchy. Active shards receive rows in proportion to their weights."""

    def __init__(self, shards: Iterable[Shard]):
        self.shards = sorted(shards)
        if len({shard.shard for shard in self.shards}) < len(self.shards):
            raise ValueError("a shard number occurs twice")
        if not all(0 < shard.weight < math.inf for shard in self.shards):
            raise ValueError(
                "weights must be positive; make a shard vacant to empty it"
            )
        if all(shard.is_vacant for shard in self.shards):
            raise ValueError("at least one shard must be in service")

    @classmethod
    def regular(
        cls, n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 3
    ) -> Self:
        """Build a tree of equally weighted shards, numbered from 0, that fill the racks in order.

        The last region is padded with vacant shards.
        """
        shards_per_region = shards_per_rack * racks_per_region
        return cls(
            Shard(
                shard_id // shards_per_region,
                shard_id // shards_per_rack,
                shard_id,
                1.0,
                shard_id >= n_shards,
            )
            for shard_id in range(
                math.ceil(n_shards / shards_per_region) * shards_per_region
            )
        )

    def reweighted(self, weights: Mapping[int, float]) -> Self:
        """Return a copy of the tree with new weights for the given shards."""
        return type(self)(
            shard._replace(weight=weights.get(shard.shard, shard.weight))
            for shard in self.shards
        )

    def drained(self, *shard_ids: int) -> Self:
        """Return a copy of the tree with the given shards also marked vacant."""
        return type(self)(
            shard._replace(is_vacant=shard.is_vacant or shard.shard in shard_ids)
            for shard in self.shards
        )

    def _levels(self) -> Iterator[Column]:
        """Yield each level as a single `CHILDREN_TYPE` literal to keep the query plan small."""
        for depth in range(1, len(LEVELS) + 1):
            shards_by_path = defaultdict(list)
            children = defaultdict(list)
            for shard in self.shards:
                shards_by_path[shard[:depth]].append(shard)
            for node, (path, shards) in enumerate(shards_by_path.items()):
                is_active = [not s.is_vacant for s in shards]
                child = {
                    "node": node,
                    "id": path[-1],
                    "weight": sum(s.weight for s in shards),
                }
                child.update(is_open=any(is_active), is_full=all(is_active))
                children[path[:-1]].append(child)
            yield from_json(lit(json.dumps([*children.values()])), CHILDREN_TYPE)

    def place(self, key: Column | str, seed: int = SEED) -> Column:
        """Return a key's placement as a `LEVELS` struct. Equal keys, even nulls, are colocated."""
        root = "named_struct('time', double(NULL), 'node', 0, 'path', CAST(array() AS array<int>))"
        candidates = array(expr(root))
        for children in self._levels():
            candidates = _expand_candidates(
                candidates, children, xxhash64(lit(seed), key)
            )

        def to_placement(candidate: Column) -> Column:
            return struct(
                *(
                    candidate.path[depth].alias(name)
                    for depth, name in enumerate(LEVELS)
                )
            )

        return transform(candidates, to_placement)[0]


def _expand_candidates(
    candidates: Column, children: Column, key_hash: Column
) -> Column:
    """Expand a row's candidate nodes into the next level's candidates, sorted by arrival time."""

    def rank_children(parent: Column) -> Column:
        def draw_time(child: Column) -> Column:
            path = array_append(parent.path, child.id)
            uniform = (shiftrightunsigned(xxhash64(key_hash, path), 12) + 0.5) / 2**52
            time = -log(uniform) / child.weight
            child_fields = (
                child[name].alias(name) for name in ("node", "is_open", "is_full")
            )
            return struct(time.alias("time"), path.alias("path"), *child_fields)

        def align_to_parent_time(draws: Column) -> Column:
            offset = coalesce(parent.time - draws[0].time, lit(0.0))
            return transform(
                draws, lambda draw: draw.withField("time", draw.time + offset)
            )

        draws = sort_array(transform(children[parent.node], draw_time))
        return transform(array(draws), align_to_parent_time)[0]

    def prune_candidates(ranked: Column) -> Column:
        # A fully active subtree passes its time down to a shard, so later candidates can be pruned.
        first_full = nullif(array_position(ranked.is_full, True), lit(0))
        return F.slice(ranked, 1, coalesce(first_full, size(ranked)).cast("int"))

    active_children = F.filter(
        flatten(transform(candidates, rank_children)), lambda child: child.is_open
    )
    # Bind the array to a lambda argument so it is evaluated once, however often it is referenced.
    return transform(array(sort_array(active_children)), prune_candidates)[0]


def _row_size_bytes() -> Column:
    return octet_length("text").cast("long") + ID_BYTES


def _shard_key(by_text: bool) -> Column:
    return xxhash64("text") if by_text else col("doc_id")


def write_shards(
    docs: DataFrame,
    tree: ShardTree,
    output_dir: str,
    by_text: bool = False,
    seed: int = SEED,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Write documents partitioned by region, rack and shard, and return them as `read_shards` does.

    The shard key is the document id or, with `by_text`, a text hash, which colocates duplicates.
    Within a shard, documents are ordered by a hash of their id, with ties broken by id. A shard of
    any size can be written by multiple tasks. Null text is stored as an empty string, rows that
    share an id count as one document, and empty input produces no shards. An output directory that
    is already in use is rejected.
    """
    store = Store(docs.sparkSession, output_dir)
    keyed = document_texts(docs, carry).withColumn("key", _shard_key(by_text))
    assigned = keyed.select("*", inline(array(tree.place("key", seed)))).drop("key")
    assigned = assigned.withColumn("lot", xxhash64("doc_id", lit(seed)))
    sort_keys = (*LEVELS, "lot", "doc_id")
    partitioned = assigned.withColumn("size", _row_size_bytes()).repartitionByRange(
        *sort_keys
    )
    stored = store.write(
        "shards", partitioned.sortWithinPartitions(*sort_keys), partition_by=LEVELS
    )
    file_stats = stored.groupBy(*LEVELS, col("_metadata.file_name").alias("file")).agg(
        count("*").alias("n_docs"),
        F.sum("size").alias("size"),
        F.min(struct("lot", "doc_id")).alias("first"),
    )
    cumulative_docs = F.sum("n_docs").over(Window.partitionBy("shard").orderBy("first"))
    store.claim({"schema": stored.schema.toDDL(), "by_text": by_text, "seed": seed})
    index = file_stats.withColumn("first_slot", cumulative_docs - col("n_docs")).drop(
        "first"
    )
    return _with_slots(stored, store.write("index", index))


def _with_slots(stored: DataFrame, index: DataFrame) -> DataFrame:
    with_metadata = stored.selectExpr(
        "*", "_metadata.file_name AS file", "_metadata.row_index AS slot"
    )
    file_offsets = broadcast_if_small(index.select("shard", "file", "first_slot"))
    numbered = with_metadata.join(file_offsets, ["shard", "file"]).select(
        *stored.drop("lot").columns, expr("first_slot + slot AS slot")
    )
    return unpack_carried(numbered)


def read_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the documents with their `size`, `LEVELS` and `slot` (0-based position in the shard).

    Filtering on a level prunes partitions. The accompanying `index` table lists each file's
    `first_slot`, so a reader can resume in the middle of a shard.
    """
    store = Store(spark, input_dir)
    return _with_slots(
        store.read("shards", store.settings()["schema"]), store.read("index")
    )


def plan_shard_moves(
    docs: DataFrame,
    old_tree: ShardTree,
    new_tree: ShardTree,
    by_text: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Return (doc_id, size, old, new) for documents whose placement differs between two trees."""
    keyed = document_texts(docs).select(
        "doc_id", _row_size_bytes().alias("size"), _shard_key(by_text).alias("key")
    )
    placements = struct(
        old_tree.place("key", seed).alias("old"),
        new_tree.place("key", seed).alias("new"),
    )
    return keyed.select("doc_id", "size", inline(array(placements))).filter(
        "old != new"
    )
