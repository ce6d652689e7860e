"""Near-duplicate vector detection with random-hyperplane LSH (Charikar, 2002).

In each hash table, a vector's *cell* (LSH bucket) is determined by its label and the signs of its
random projections. Vectors in the same cell are compared by exact cosine similarity, with large
cells split into tiles. A pair is only counted in the first table where it collides, so tasks can
return link counts and a spanning forest without ever writing out the pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    col,
    collect_list,
    count,
    expr,
    lit,
    pmod,
)

from taglens.functions.batches import explode_lists, list_lengths, rows_to_lists, slices
from taglens.llm.arrays import group_indices
from taglens.llm.corpus import deduplicate_by_key
from taglens.operators.buckets import bucket_count, apply_per_bucket
from taglens.operators.components import connected_components, local_components
from taglens.operators.salting import HotKeys
from taglens.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    shuffle_cleanup_scope,
)

MIN_BITS = 12
VECTORS_PER_PRODUCT = 1_024
VALUES_PER_BUCKET = 2_000_000
COPIES_PER_SLICE = 2_000

IS_COMPARABLE = """
    label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
"""
# Identify exact duplicates within a label by a 128-bit hash, to avoid using vectors as keys.
DIGEST = """
    struct(xxhash64(1, label, size(embedding), embedding) AS high,
           xxhash64(2, label, size(embedding), embedding) AS low)
"""


@dataclass(frozen=True)
class SignHashing:
    """LSH scheme with `n_tables` independent sets of `n_bits` random hyperplanes."""

    n_bits: int
    n_tables: int
    seed: int

    @classmethod
    def sized(cls, n_vectors: int, threshold: float, recall: float, seed: int) -> Self:
        """Configure about one cell per vector and enough tables to meet `recall` at `threshold`."""
        n_bits = max(MIN_BITS, n_vectors.bit_length())
        collision_prob = (1 - math.acos(threshold) / math.pi) ** n_bits
        return cls(
            n_bits, math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)), seed
        )

    def codes(self, units: np.ndarray) -> np.ndarray:
        """Pack each unit vector's projection signs into one hash code per table.

        Vectors and hyperplanes are rounded to integers so the signs are identical across machines.
        """
        shape = (units.shape[1], self.n_tables * self.n_bits)
        planes = np.rint(np.random.default_rng(self.seed).normal(size=shape) * 2**12)
        codes = np.empty((len(units), self.n_tables), np.int64)
        for start in range(0, len(units), VECTORS_PER_PRODUCT):
            chunk = slice(start, start + VECTORS_PER_PRODUCT)
            signs = np.rint(units[chunk] * 2**24) @ planes > 0
            codes[chunk] = signs.reshape(
                -1, self.n_tables, self.n_bits
            ) @ 2 ** np.arange(self.n_bits)
        return codes


def _group_by_dimension(
    rows: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the rows for each embedding dimension, along with their float64 unit vectors."""
    for indices in group_indices(list_lengths(rows["embedding"])):
        group = rows.take(indices)
        vectors = (
            group["embedding"]
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(group), -1)
        )
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        yield group, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _hash_to_cells(vectors: DataFrame, lsh: SignHashing) -> DataFrame:
    """Return (vec_id, table, cell) for every vector and hash table."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 * VECTORS_PER_PRODUCT):
            for group, units in _group_by_dimension(batch):
                codes = rows_to_lists(lsh.codes(units))
                yield group.drop_columns("embedding").append_column("codes", codes)

    return (
        vectors.selectExpr(
            "vec_id", "xxhash64(label, size(embedding)) AS space", "embedding"
        )
        .mapInArrow(hash_partition, "vec_id long, space long, codes array<long>")
        .selectExpr("vec_id", "space", "posexplode(codes) AS (table, code)")
        .selectExpr("vec_id", "table", "xxhash64(space, table, code) AS cell")
    )


def _assign_tiles(cell_members: DataFrame, candidate_cells: DataFrame) -> DataFrame:
    """Return one row per (vector, tile), listing the hash tables that put the vector in the tile.

    A tile covers one slice of a cell (`side` 0) or two (sides -1 and 1). Cells with the same
    minimum id share tiles, so a group of near-duplicates is shuffled once, not once per table.
    """
    return (
        cell_members.join(candidate_cells, "cell")
        .withColumn("own", expr("pmod(xxhash64(vec_id), n_slices)"))
        .withColumn("other", expr("explode(sequence(0L, n_slices - 1))"))
        .groupBy(
            "vec_id",
            expr(
                "xxhash64(pivot, n_slices, least(own, other), greatest(own, other)) AS tile"
            ),
            expr("int(sign(own - other)) AS side"),
        )
        .agg(collect_list("table").alias("tables"))
    )


def _iter_tile_comparisons(
    rows: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (table, left indices, right indices) for each comparison that may find a new pair."""
    row_indices, tables = explode_lists(rows["tables"])
    table = tables.to_numpy()
    side = rows["side"].to_numpy()
    _, tile = np.unique(rows["tile"].to_numpy(), return_inverse=True)
    seen = set()
    for entries in group_indices(tile[row_indices] << 32 | table):
        members = row_indices[entries]
        if members.tobytes() not in seen:
            seen.add(members.tobytes())
            yield table[entries[0]], members[side[members] <= 0], members[
                side[members] >= 0
            ]


def _verify_candidates(
    rows: pa.RecordBatch, units: np.ndarray, lsh: SignHashing, threshold: float
) -> pa.Table:
    """Verify one task's tiles by exact cosine similarity, returning (vec_id, n_links, linked_to)."""
    codes = np.ascontiguousarray(lsh.codes(units).T)
    vec_id, n_copies, side = (
        rows[name].to_numpy() for name in ("vec_id", "n_copies", "side")
    )
    n_links = np.zeros(len(rows), np.int64)
    forest = [np.empty((2, 0), np.int64)]
    for table, left, right in _iter_tile_comparisons(rows):
        is_similar = units[left] @ units[right].T >= threshold
        src, dst = np.nonzero(
            is_similar if side[left].any() else np.triu(is_similar, 1)
        )
        src, dst = left[src], right[dst]
        for prev_codes in codes[:table]:
            if not len(src):
                break
            is_new = prev_codes[src] != prev_codes[dst]
            src, dst = src[is_new], dst[is_new]
        if len(src):
            np.add.at(n_links, src, n_copies[dst])
            np.add.at(n_links, dst, n_copies[src])
            forest.append(local_components(vec_id[src], vec_id[dst]))
    high, low = local_components(*np.hstack(forest))
    link_counts = pa.table({"vec_id": vec_id, "n_links": n_links}).filter(n_links > 0)
    edges = pa.table({"vec_id": high, "linked_to": low})
    return pa.concat_tables([link_counts, edges], promote_options="default")


def _find_similar_vectors(
    distinct_vectors: DataFrame,
    max_dim: int,
    lsh: SignHashing,
    threshold: float,
    tile_rows: int,
) -> DataFrame:
    """Return materialized rows that each hold a partial `n_links` count or a `linked_to` edge."""
    cell_members = _hash_to_cells(distinct_vectors, lsh)
    candidate_cells = materialize(
        cell_members.groupBy("cell")
        .agg(F.min("vec_id").alias("pivot"), count("*").alias("n"))
        .filter("n > 1")
        .select("cell", "pivot", ceil(col("n") / tile_rows).alias("n_slices"))
    )
    tiles, n_rows = materialize_with_metrics(
        _assign_tiles(cell_members, candidate_cells), "count(*)"
    )
    total_values = n_rows * (max_dim + lsh.n_tables)
    n_buckets = bucket_count(
        distinct_vectors.sparkSession, total_values, VALUES_PER_BUCKET
    )
    bucketed = tiles.join(
        distinct_vectors.drop("label", "digest"), "vec_id"
    ).withColumn("bucket", pmod("tile", lit(n_buckets)).cast("int"))

    def verify_bucket(bucket: pa.Table) -> pa.Table:
        (rows,) = bucket.combine_chunks().to_batches()
        groups = _group_by_dimension(rows)
        return pa.concat_tables(
            _verify_candidates(group, units, lsh, threshold) for group, units in groups
        )

    matches = materialize(
        apply_per_bucket(
            bucketed, verify_bucket, "vec_id long, n_links long, linked_to long"
        )
    )
    release(candidate_cells, tiles)
    return matches


def _propagate_to_duplicates(
    digest_results: DataFrame, digests: DataFrame
) -> DataFrame:
    """Join per-digest results back to each (vec_id, digest) row, salting hot keys to avoid skew."""
    valid_rows = digests.filter("digest IS NOT NULL")
    invalid_rows = digests.filter("digest IS NULL")
    hot_keys = HotKeys(valid_rows, "digest", COPIES_PER_SLICE, eager=True)
    return (
        hot_keys.salt(valid_rows, "vec_id")
        .join(hot_keys.replicate(digest_results), ["digest", "salt"])
        .select("vec_id", "n_links", "component_id")
        .union(invalid_rows.selectExpr("vec_id", "0L", "vec_id"))
        .withColumn("kept", expr("component_id = vec_id"))
    )


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    seed: int = 42,
    tile_rows: int = 1_024,
) -> DataFrame:
    """Cluster (vec_id, embedding, label) rows linked by cosine similarity of at least `threshold`.

    Only vectors with the same label and dimension are compared. Pairs below the threshold are never
    linked. Pairs at the threshold are found with probability `recall`, more similar pairs with
    higher probability, and exact duplicates always. A task compares at most about `tile_rows` by
    `tile_rows` vectors at a time.

    Returns one row per vector: `vec_id`, `n_links` (number of direct neighbors), `component_id`
    (minimum id in its connected component) and `kept` (whether it has that id). Vectors that are
    unlabeled, null, empty or zero, or contain a null, infinite or NaN value, are never linked. Rows
    are deduplicated by id.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    with shuffle_cleanup_scope(embeddings.sparkSession):
        vectors = deduplicate_by_key(embeddings, "vec_id", "embedding", "label")
        vectors = vectors.withColumn(
            "digest", expr(f"if({IS_COMPARABLE}, {DIGEST}, NULL)")
        )
        digests = materialize(vectors.select("vec_id", "digest"))
        distinct_vectors, n_distinct, max_dim = materialize_with_metrics(
            vectors.filter(IS_COMPARABLE)
            .groupBy("digest")
            .agg(
                F.min("vec_id").alias("vec_id"),
                count("*").alias("n_copies"),
                *(any_value(name).alias(name) for name in ("label", "embedding")),
            ),
            *("count(*)", "max(size(embedding))"),
        )
        lsh = SignHashing.sized(n_distinct, threshold, recall, seed)
        matches = _find_similar_vectors(
            distinct_vectors, max_dim, lsh, threshold, tile_rows
        )
        degrees = matches.groupBy("vec_id").agg(F.sum("n_links").alias("n"))
        edges = matches.selectExpr("vec_id AS high", "linked_to AS low").dropna()
        digest_results = materialize(
            distinct_vectors.join(degrees, "vec_id", "left")
            .join(
                connected_components(edges).withColumnRenamed("high", "vec_id"),
                "vec_id",
                "left",
            )
            .selectExpr(
                "digest",
                "coalesce(n, 0) + n_copies - 1 AS n_links",
                "coalesce(low, vec_id) AS component_id",
            )
        )
    release(distinct_vectors, matches)
    return _propagate_to_duplicates(digest_results, digests)
