"""Conversation prefix trie: finds shared prefixes and the tokens saved by sharing them.

Identical conversations are deduplicated into one weighted *sequence* with a list of their ids.
Leaves are the sequences that are not a proper prefix of any other, and every node metric is an
aggregate over the weighted sequences that pass through the node. No step iterates over the depth.

Texts are reduced to digests before any shuffle. A prefix is keyed by its depth and by the running
sums of three 42-bit hashes of each turn's depth and digest. The sums can be computed range by
range, so even a single conversation does not have to fit in one task.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    octet_length,
    regexp_count,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
)

from taglens.llm.corpus import WORD_PATTERN
from taglens.operators.ranking import number_rows, running_totals
from taglens.operators.salting import make_salted_edge_join
from taglens.sources.scratch import materialize, release, shuffle_cleanup_scope

LANES = ("lane_0", "lane_1", "lane_2")
# The hashes are signed, so their sum stays well within 64 bits.
LANE_BITS = 42

# Ids in one page of `ends` differ only in this many low bits, which bounds the page size.
PAGE_BITS = 14
ROWS_PER_SLICE = 1_000
DIGESTS_PER_BATCH = 10_000


def _hash_turns(turns: DataFrame) -> DataFrame:
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    digest = unhex(sha2(concat_ws(":", octet_length(role), role, text), 256))
    return turns.filter("conv_id IS NOT NULL").select(
        col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        substring(digest, 1, 16).alias("turn_digest"),
    )


def _prefix_key(depth: Column, lane_sum: Callable[[str], Column]) -> Column:
    return struct(depth.alias("depth"), *(lane_sum(lane).alias(lane) for lane in LANES))


def _build_prefixes(
    turns: DataFrame, conv_ids: DataFrame | None, n_tokens: Column
) -> DataFrame:
    """Return one row per prefix of each conversation, including the empty prefix.

    `n_tokens` counts the tokens in the prefix's last turn; `n_onward` also includes later turns.
    """
    digests = _hash_turns(turns).select(
        "conv_id", "turn", "turn_digest", n_tokens.alias("n_tokens")
    )
    depth = col("position") + 1
    hashes = {
        lane: shiftright(xxhash64(lit(lane), depth, "turn_digest"), 64 - LANE_BITS)
        for lane in LANES
    }
    hashed = number_rows(digests, ["conv_id"], ["turn", "turn_digest"]).withColumns(
        hashes
    )
    cumulative = running_totals(
        hashed.drop("turn"), ["conv_id"], ["position"], [*LANES, "n_tokens"]
    )
    nonempty_prefixes = materialize(
        cumulative.select(
            "conv_id",
            _prefix_key(depth, lambda lane: col(f"{lane}_so_far")).alias("node"),
            _prefix_key(depth - 1, lambda lane: expr(f"{lane}_so_far - {lane}")).alias(
                "parent"
            ),
            "turn_digest",
            "n_tokens",
            expr("n_tokens_total - n_tokens_so_far + n_tokens AS n_onward"),
            (depth == col("group_size")).alias("is_whole"),
        )
    )
    roots = nonempty_prefixes.filter("node.depth = 1").select("conv_id", "n_onward")
    if conv_ids is not None:
        extra_ids = conv_ids.select(col("conv_id").cast("long")).dropna()
        roots = roots.unionByName(extra_ids, allowMissingColumns=True)
        roots = roots.groupBy("conv_id").agg(F.max("n_onward").alias("n_onward"))
    zero = lit(0).cast("long")
    roots = roots.select(
        "conv_id",
        _prefix_key(zero, lambda _: zero).alias("node"),
        zero.alias("n_tokens"),
        coalesce("n_onward", zero).alias("n_onward"),
        isnull("n_onward").alias("is_whole"),
    )
    return nonempty_prefixes.unionByName(materialize(roots), allowMissingColumns=True)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as two tables. A node is keyed by its minimum member `conv_id` and its `depth`.

    `nodes` has one row per distinct prefix of `depth` turns, with the root at depth 0. A node's
    members are the conversations that start with its prefix. The columns are `parent_conv_id` (null
    for the root), `n_convs` (members), `n_ends` (members with no further turn), `n_children`,
    `n_leaves` (in its subtree, itself included), `saved_tokens` (tokens saved in its subtree by
    processing each node once instead of once per member), and the `n_tokens` and `turn_digest` of
    its last turn.

    `ends` lists the members that end at each node, as sorted `conv_ids` arrays ordered by `page`.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def of(
        cls,
        turns: DataFrame,
        conv_ids: DataFrame | None = None,
        token_pattern: str = WORD_PATTERN,
    ) -> Self:
        """Build the trie from rows of (conv_id, turn, role, text); other columns are ignored.

        Turns are ordered by `turn`, nulls first, with ties broken by a digest of role and text.
        Every row counts as a turn, including duplicates. A null role or text is treated as empty,
        and rows with a null `conv_id` are ignored. `conv_ids` may list additional conversations,
        which have no turns and end at the root. With no conversations, the trie has no root.
        Tokens are the matches of `token_pattern`.
        """
        n_tokens = regexp_count("text", lit(token_pattern)).cast("long")
        with shuffle_cleanup_scope(turns.sparkSession):
            prefixes = _build_prefixes(turns, conv_ids, n_tokens)
            end_pages = materialize(
                prefixes.filter("is_whole")
                .groupBy("node", shiftright("conv_id", PAGE_BITS).alias("page"))
                .agg(sort_array(collect_list("conv_id")).alias("conv_ids"))
            )
            sequences = end_pages.groupBy("node").agg(
                expr("min(conv_ids[0]) AS conv_id"),
                expr("sum(size(conv_ids)) AS weight"),
            )
            nodes = _aggregate_nodes(prefixes, materialize(sequences))
        ends = end_pages.join(nodes.filter("n_ends > 0"), "node")
        return cls(
            nodes.drop("node"), ends.select("conv_id", "depth", "page", "conv_ids")
        )

    def with_texts(self, turns: DataFrame) -> DataFrame:
        """Return the nodes with the `role` and `text` of their last turn (null for the root)."""
        join_keys = ["conv_id", "turn_digest"]
        return self.nodes.join(
            _hash_turns(turns).drop("turn").distinct(), join_keys, "left"
        )

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with `ends_sha256`, the SHA-256 of the ids that end at each node.

        Ids are hashed as comma-separated decimals. Partial digests cannot be merged, so a node's
        pages are streamed through the hash one at a time.
        """

        def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            pages = (page for batch in batches for page in batch.to_pylist())
            for (conv_id, depth), node_pages in groupby(
                pages, itemgetter("conv_id", "depth")
            ):
                digest = hashlib.sha256(next(node_pages)["ids"])
                for page in node_pages:
                    digest.update(b"," + page["ids"])
                yield {
                    "conv_id": conv_id,
                    "depth": depth,
                    "ends_sha256": digest.hexdigest(),
                }

        def hash_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(
                pa.RecordBatch.from_pylist,
                batched(iter_digests(batches), DIGESTS_PER_BATCH),
            )

        key_cols = ["conv_id", "depth"]
        end_digests = (
            self.ends.repartition(*key_cols)
            .sortWithinPartitions(*key_cols, "page")
            .selectExpr(
                *key_cols,
                "binary(array_join(CAST(conv_ids AS array<string>), ',')) AS ids",
            )
            .mapInArrow(hash_partition, "conv_id long, depth long, ends_sha256 string")
        )
        empty_digest = {"ends_sha256": hashlib.sha256().hexdigest()}
        return self.nodes.join(end_digests, key_cols, "left").fillna(empty_digest)


def _aggregate_nodes(prefixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Aggregate the prefixes of each sequence's representative conversation into trie nodes.

    A sequence *owns* the nodes where it has the minimum `conv_id`, which form the tail of its path.
    From any node onward, only the tokens in the nodes it owns count toward its processing cost.
    """
    join_prefixes = make_salted_edge_join(prefixes, "conv_id", "node", ROWS_PER_SLICE)
    node_owners = materialize(
        join_prefixes(sequences.select("conv_id"))
        .groupBy("node", "parent", "n_tokens", "turn_digest")
        .agg(F.min("conv_id").alias("conv_id"))
    )
    child_counts = node_owners.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    leaves = sequences.join(child_counts, "node", "left_anti").selectExpr(
        "conv_id", "true AS is_leaf"
    )
    owned_tokens = node_owners.groupBy("conv_id").agg(
        F.sum("n_tokens").alias("n_owned")
    )
    sequence_stats = sequences.join(leaves, "conv_id", "left").join(
        owned_tokens, "conv_id", "left"
    )
    node_totals = (
        join_prefixes(sequence_stats.drop("node"))
        .groupBy("node")
        .agg(
            expr("sum(weight) AS n_convs"),
            expr("sum(if(is_whole, weight, 0)) AS n_ends"),
            expr("count(is_leaf) AS n_leaves"),
            expr(
                "sum(weight * n_onward - least(coalesce(n_owned, 0), n_onward)) AS saved_tokens"
            ),
        )
    )
    join_children = make_salted_edge_join(
        node_owners.filter("parent IS NOT NULL"), "parent", "node", ROWS_PER_SLICE
    )
    children = join_children(
        node_owners.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    )
    with_parent_ids = children.unionByName(
        node_owners.filter("parent IS NULL"), allowMissingColumns=True
    )
    nodes = materialize(
        with_parent_ids.join(node_totals, "node")
        .join(child_counts, "node", "left")
        .selectExpr(
            *("conv_id", "node.depth", "parent_conv_id", "n_convs", "n_ends"),
            "coalesce(n_children, 0) AS n_children",
            *("n_leaves", "saved_tokens", "n_tokens", "turn_digest", "node"),
        )
    )
    release(node_owners, sequences)
    return nodes
