"""Pack documents into training sequences of several allowed lengths using best-fit bin packing.

Document pieces are hash-partitioned into groups of a few thousand, and each group is packed
independently. This wastes at most about one sequence per group, and a task needs only one group
at a time.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    format_string,
    inline,
    lit,
    raise_error,
    struct,
    transform,
    when,
)

from taglens.functions.batches import to_lists
from taglens.llm.corpus import deduplicate_by_key
from taglens.operators.buckets import apply_per_bucket
from taglens.sources.scratch import materialize_with_metrics

PIECE_COLUMNS = ("doc_id", "doc_offset", "n_tokens")
PACKED_SCHEMA = "sequence_id long, capacity long, position long, doc_id long, doc_offset long, n_tokens long"
SEQUENCE_SCHEMA = (
    "sequence_id long, ids array<int>, doc_ids array<long>, lengths array<long>"
)


def training_costs(
    lengths: Sequence[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 128.0,
    attention_span: float = 32_768.0,
) -> dict[int, float]:
    """Return each sequence length's cost in tokens: fixed overhead + length + quadratic attention.

    At `attention_span` tokens, attention costs as much as everything else.
    """
    return {
        length: overhead + length + length**2 / attention_span for length in lengths
    }


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], ...]:
    """Pack sizes given in descending order. Return their bins and positions, and bin capacities.

    Each item goes to the open bin with the tightest fit. If none has room, a new bin is opened with
    the length that has the lowest cost per usable token, given the tokens left to pack. Finally,
    each bin shrinks to the cheapest length that fits its contents.
    """

    def choose_capacity(min_length: int, available_tokens: int) -> int:
        candidates = (length for length in costs if length >= min_length)
        return min(
            candidates,
            key=lambda length: (costs[length] / min(length, available_tokens), length),
        )

    open_bins: list[tuple[int, int]] = []
    bin_ids, positions, bin_loads = [], [], []
    remaining_tokens = sum(sizes)
    for size in sizes:
        index = bisect_left(open_bins, (size, 0))
        if index < len(open_bins):
            free_space, bin_id = open_bins.pop(index)
        else:
            free_space = choose_capacity(size, remaining_tokens)
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids.append(bin_id)
        positions.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bin_ids, positions, [choose_capacity(load, load) for load in bin_loads]


def _validate_costs(costs: Mapping[int, float] | None) -> dict[int, float]:
    costs = dict(training_costs() if costs is None else costs)
    if min(costs, default=0) < 1:
        raise ValueError(
            "costs needs at least one length, and every length must be positive"
        )
    return costs


def _split_into_pieces(
    documents: DataFrame, max_length: int, n_groups: int
) -> DataFrame:
    """Explode documents into one row per piece, with its `doc_offset`, `n_tokens` and `bucket`."""
    offsets = expr(f"explode(sequence(0L, n_tokens - 1, {max_length}))")
    return (
        documents.withColumn("doc_offset", offsets)
        .withColumn("n_tokens", expr(f"least(n_tokens - doc_offset, {max_length})"))
        .withColumn(
            "bucket", expr(f"int(pmod(xxhash64(doc_id, doc_offset), {n_groups}))")
        )
    )


def _pack_group(
    group: pa.Table, costs: Mapping[int, float], n_groups: int
) -> tuple[np.ndarray, pa.Table]:
    """Pack a group's pieces. Return their sort indices and, in that order, sequence assignments."""
    sort_keys = [
        ("n_tokens", "descending"),
        ("doc_id", "ascending"),
        ("doc_offset", "ascending"),
    ]
    order = pc.sort_indices(group, sort_keys).to_numpy()
    pieces = group.select(PIECE_COLUMNS).take(order)
    bin_ids, positions, capacities = map(
        np.array, pack_best_fit(pieces["n_tokens"].to_pylist(), costs)
    )
    assignments = {
        "sequence_id": bin_ids * n_groups + group["bucket"][0].as_py(),
        "capacity": capacities[bin_ids],
        "position": positions,
    }
    return order, pa.table(assignments | {name: pieces[name] for name in PIECE_COLUMNS})


def pack_sequences(
    lengths: DataFrame,
    costs: Mapping[int, float] | None = None,
    pieces_per_group: int = 4_096,
) -> DataFrame:
    """Assign every token of the (doc_id, n_tokens) rows to one position in a training sequence.

    `costs` maps each allowed sequence length to its cost; see `training_costs`. Only documents
    that exceed the maximum length are split, into full sequences and a remainder.

    Returns one row per piece: `sequence_id` (unique, not consecutive), the sequence's `capacity`,
    the piece's `position` in it, `doc_id`, `doc_offset` and `n_tokens`. Ties in size are broken by
    id. Documents with null or non-positive `n_tokens` are skipped, and rows with the same id are
    treated as one document.
    """
    costs = _validate_costs(costs)
    max_length = max(costs)
    materialized, n_pieces = materialize_with_metrics(
        lengths.select("doc_id", col("n_tokens").cast("long")).filter("n_tokens > 0"),
        F.sum(ceil(col("n_tokens") / max_length)),
    )
    n_groups = max(1, math.ceil(n_pieces / pieces_per_group))
    pieces = _split_into_pieces(
        deduplicate_by_key(materialized, "doc_id", "n_tokens"), max_length, n_groups
    )
    return apply_per_bucket(
        pieces, lambda group: _pack_group(group, costs, n_groups)[1], PACKED_SCHEMA
    )


def pack_tokens(
    tokens: DataFrame,
    costs: Mapping[int, float] | None = None,
    pieces_per_group: int = 4_096,
    pad_id: int = 0,
) -> DataFrame:
    """Pack stored (doc_id, n_tokens, ids) rows and fill the sequences in a single shuffle.

    Equivalent to `pack_sequences` followed by `fill_sequences`, including edge cases. Token ids
    are shuffled with each piece, so a task holds at most about `pieces_per_group` sequences.
    """
    costs = _validate_costs(costs)
    max_length = max(costs)
    documents = deduplicate_by_key(
        tokens.filter("n_tokens > 0"), "doc_id", "n_tokens", "ids"
    )
    (n_pieces,) = documents.agg(F.sum(ceil(col("n_tokens") / max_length))).first()
    n_groups = math.ceil((n_pieces or 1) / pieces_per_group)
    pieces = _split_into_pieces(documents, max_length, n_groups).withColumn(
        "ids", _slice_piece_ids(col("doc_offset"), col("n_tokens"))
    )

    def build_sequences(group: pa.Table) -> pa.Table:
        order, assignments = _pack_group(group, costs, n_groups)
        sequence_order = np.argsort(
            assignments["sequence_id"].to_numpy(), kind="stable"
        )
        assignments = assignments.take(sequence_order)
        sequence_id, capacity, _, doc_id, _, n_tokens = map(
            np.asarray, assignments.columns
        )
        sequence_ids, first_indices, piece_counts = np.unique(
            sequence_id, True, return_counts=True
        )
        capacities = capacity[first_indices]
        n_used = np.add.reduceat(n_tokens, first_indices)
        run_lengths = np.column_stack([n_used, capacities - n_used]).ravel()
        is_token = np.repeat(np.tile([True, False], len(first_indices)), run_lengths)
        ids = np.full(len(is_token), pad_id, np.int32)
        ids[is_token] = pc.list_flatten(
            group["ids"].take(order[sequence_order])
        ).to_numpy()
        columns = {
            "sequence_id": sequence_ids,
            "ids": to_lists(ids, capacities),
            "doc_ids": to_lists(doc_id, piece_counts),
            "lengths": to_lists(n_tokens, piece_counts),
        }
        return pa.table(columns)

    return apply_per_bucket(pieces, build_sequences, SEQUENCE_SCHEMA)


def _slice_piece_ids(doc_offset: Column, n_tokens: Column) -> Column:
    """Return the slice of a document's `ids` that belongs to one piece."""
    start = doc_offset.cast("int")
    length = n_tokens.cast("int")
    missing_ids_error = raise_error(
        format_string("too few ids for document %d", "doc_id")
    )
    ids = when(F.size("ids") >= start + length, F.slice("ids", start + 1, length))
    return ids.otherwise(missing_ids_error)


def fill_sequences(pieces: DataFrame, tokens: DataFrame, pad_id: int = 0) -> DataFrame:
    """Fill the sequences from `pack_sequences` with the ids in `tokens`, as read from token files.

    Returns one row per sequence: `sequence_id`, its `ids` padded to capacity, and its pieces'
    `doc_ids` and `lengths` in order, which a trainer uses to mask cross-document attention. Raises
    an error if a piece's ids are missing. A document's full id array is shuffled only once,
    regardless of its number of pieces, and no group is larger than a sequence.
    """
    assignment = struct("sequence_id", "capacity", "position", "doc_offset", "n_tokens")
    assignments = pieces.groupBy("doc_id").agg(collect_list(assignment).alias("places"))

    def attach_ids(piece: Column) -> Column:
        return piece.withField(
            "ids", _slice_piece_ids(piece["doc_offset"], piece["n_tokens"])
        )

    slices = assignments.join(tokens.select("doc_id", "ids"), "doc_id", "left").select(
        "doc_id", inline(transform("places", attach_ids))
    )
    sequences = slices.groupBy("sequence_id").agg(
        expr(
            "sort_array(collect_list(struct(position, doc_id, n_tokens, ids))) AS parts"
        ),
        expr("int(max(capacity) - sum(n_tokens)) AS n_pads"),
    )
    return sequences.select(
        "sequence_id",
        concat(flatten("parts.ids"), array_repeat(lit(pad_id), "n_pads")).alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.n_tokens").alias("lengths"),
    )
