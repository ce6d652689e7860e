"""Exchange clustering (Kneser and Ney, 1993) over distributed bigram counts.

Each sweep has two passes. The first reassigns the most frequent (heavy) units sequentially. The
second reassigns all other units in parallel, as in Uszkoreit and Brants (2008), each to the class
that most improves the corpus likelihood. Their class assignments are stored in a DataFrame that is
joined in whenever the class bigram counts are recomputed.
"""

import logging
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from taglens.functions.batches import rows_to_lists, slices
from taglens.llm.arrays import (
    PACKED_SCHEMA,
    get_string_buffers,
    compress,
    decompress,
    group_indices,
    is_run_start,
    pack,
    to_binary_array,
    unpack,
)
from taglens.llm.class_model.gains import best_classes, log_likelihood
from taglens.llm.class_model.heavy import NEIGHBOUR, HeavyUnits, build_position_index
from taglens.llm.class_model.lookup import DictionaryEncodedTexts, WordLookup
from taglens.operators.buckets import bucket_count, assign_buckets, apply_per_bucket
from taglens.sources.scratch import materialize, materialize_with_metrics, release

log = logging.getLogger(__name__)

# Clustering has converged once a sweep contributes at most this fraction of the total gain.
SETTLED_SHARE = 0.005
# Recompute profiles between passes only if the first exceeds this fraction of the total gain.
RECOUNT_SHARE = 0.1

UNIT_BITS = 32
# A key packs a unit into the high bits, and the next unit or a profile column into the low bits.
COUNT = np.dtype([("key", "i8"), ("n", "i8")])

# A block of units and their profiles, as a dense matrix of the smallest integer dtype that fits.
BLOCK_SCHEMA = "units binary, profiles binary"

BATCHES_PER_COUNT = 4
BIGRAMS_PER_BUCKET = 3_000_000
# Approximate matrix cells per chunk when building profiles, and the maximum when scoring moves.
CELLS_PER_COUNT = 2**19
CELLS_PER_BLOCK = 2**21


def _encode_bigram_key(unit: np.ndarray, low_bits: np.ndarray) -> np.ndarray:
    return unit.astype(np.int64) << UNIT_BITS | low_bits


def _decode_bigram_keys(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (counts["key"] >> UNIT_BITS).astype(np.int32), counts["key"].astype(np.int32)


def _make_counts(keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    counts = np.empty(len(keys), COUNT)
    counts["key"], counts["n"] = keys, n
    return counts


def _concat_counts(chunks: list[np.ndarray]) -> np.ndarray:
    # View as int64 for a bulk copy; NumPy copies structured arrays field by field.
    return np.concatenate([counts.view(np.int64) for counts in chunks]).view(COUNT)


def _sum_by_key(counts: np.ndarray) -> np.ndarray:
    """Sum the counts for each key and return them in ascending key order."""
    counts = counts.take(np.argsort(counts["key"]))
    run_starts = np.flatnonzero(is_run_start(counts["key"]))
    totals = counts.take(run_starts)
    totals["n"] = np.add.reduceat(counts["n"], run_starts)
    return totals


def _pack_by_bucket(counts: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    # Downcast the bucket IDs because NumPy sorts small integer dtypes in linear time.
    return pack(counts, buckets.astype(np.min_scalar_type(buckets.max(initial=0))))


def _compress_counts(counts: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Compress sorted counts into one row per bucket, delta-encoding the keys."""
    packed = _pack_by_bucket(counts, buckets)
    blobs = []
    for blob in packed["records"]:
        records = np.frombuffer(blob.as_buffer(), COUNT).copy()
        records["key"][1:] = np.diff(records["key"])
        blobs.append(compress(records))
    return pa.record_batch(
        {"bucket": packed["bucket"], "records": pa.array(blobs, pa.binary())}
    )


def _decompress_counts(blobs: pa.ChunkedArray) -> np.ndarray:
    chunks = [decompress(blob, COUNT) for blob in blobs.to_pylist()]
    for records in chunks:
        records["key"] = records["key"].cumsum()
    return _concat_counts(chunks)


def _count_partial_bigrams(encoded_df: DataFrame, n_buckets: int) -> DataFrame:
    """Pre-aggregate bigram counts a few batches at a time, then bucket by bigram and compress."""

    def extract_bigrams(texts: DictionaryEncodedTexts) -> np.ndarray:
        stream = texts.stream(np.where(texts.values > 0, texts.values, texts.units))
        return _encode_bigram_key(stream[:-1], stream[1:])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in batched(
            map(extract_bigrams, DictionaryEncodedTexts.each(batches)),
            BATCHES_PER_COUNT,
        ):
            keys, n = np.unique(np.concatenate(chunks), return_counts=True)
            yield _compress_counts(
                _make_counts(keys, n), assign_buckets(keys, n_buckets)
            )

    return encoded_df.mapInArrow(count_partition, PACKED_SCHEMA)


def pack_neighbours(
    sorted_units: np.ndarray, unit: np.ndarray, neighbour: np.ndarray, n: np.ndarray
) -> pa.BinaryArray:
    """Pack `NEIGHBOUR` records into one binary value per unit in `sorted_units` (ascending)."""
    max_count = np.iinfo(NEIGHBOUR["n"]).max
    overflow = np.flatnonzero(n > max_count)
    rows = np.append(np.arange(len(n)), overflow.repeat((n[overflow] - 1) // max_count))
    records = np.rec.fromarrays(
        [neighbour[rows], np.minimum(n[rows], max_count)], dtype=NEIGHBOUR
    )
    records["n"][overflow] = (n[overflow] - 1) % max_count + 1
    order = np.argsort(_encode_bigram_key(unit[rows], records["unit"]))
    return to_binary_array(
        records.take(order),
        np.append(unit[rows[order]].searchsorted(sorted_units), len(rows)),
    )


def unpack_neighbours(blobs: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened `NEIGHBOUR` records and the number of records in each blob."""
    data, offsets = get_string_buffers(blobs)
    return (
        data[offsets[0] : offsets[-1]].view(NEIGHBOUR),
        np.diff(offsets) // NEIGHBOUR.itemsize,
    )


def _build_neighbour_lists(
    partial_df: DataFrame, n_listed: int, n_buckets: int
) -> DataFrame:
    """Build one row per unit, with packed counts of the other units `before` and `after` it.

    `n` is the unit's frequency and `n_doubled` its self-transition count. A listed unit's row omits
    unlisted neighbours so that it does not grow with the vocabulary. Those bigrams are stored in
    the rows of the unlisted units.
    """

    def get_shard(unit: np.ndarray, neighbour: np.ndarray) -> np.ndarray:
        """Return each unit's shard ID, or -1 if its row omits that neighbour."""
        return np.where(
            (unit >= n_listed) | (neighbour < n_listed), unit % n_buckets, -1
        )

    def merge_and_route(bucket: pa.Table) -> pa.Table:
        """Sum each bigram's partial counts and route it to the shards whose rows include it."""
        totals = _sum_by_key(_decompress_counts(bucket["records"]))
        units = _decode_bigram_keys(totals)
        left = get_shard(*units)
        right = get_shard(*units[::-1])
        routes = (left, left >= 0), (right, (right >= 0) & (right != left))
        return pa.Table.from_batches(
            [_compress_counts(totals[mask], shards[mask]) for shards, mask in routes]
        )

    def build_rows(shard: pa.Table) -> pa.Table:
        bigrams = _decompress_counts(shard["records"])
        shard_id = shard["bucket"][0].as_py()
        left, right = _decode_bigram_keys(bigrams)
        owns_left = get_shard(left, right) == shard_id
        owns_right = get_shard(right, left) == shard_id
        units = np.union1d(left[owns_left], right[owns_right])
        n = bigrams["n"]
        is_self_transition = left == right

        def sum_by_unit(mask: np.ndarray) -> np.ndarray:
            return np.bincount(
                units.searchsorted(left[mask]), n[mask], len(units)
            ).astype(np.int64)

        def pack_side(
            unit: np.ndarray, neighbour: np.ndarray, in_shard: np.ndarray
        ) -> pa.BinaryArray:
            rows = np.flatnonzero(in_shard & ~is_self_transition)
            return pack_neighbours(units, unit[rows], neighbour[rows], n[rows])

        counts = {
            "n": sum_by_unit(owns_left),
            "n_doubled": sum_by_unit(is_self_transition),
        }
        sides = {
            "before": pack_side(right, left, owns_right),
            "after": pack_side(left, right, owns_left),
        }
        return pa.table({"unit": units, **counts, **sides})

    schema = "unit int, n long, n_doubled long, before binary, after binary"
    return apply_per_bucket(
        apply_per_bucket(partial_df, merge_and_route, PACKED_SCHEMA), build_rows, schema
    )


def _to_blocks(
    units: np.ndarray, profiles: np.ndarray, groups: list
) -> dict[str, pa.Array]:
    """Serialize profiles into `BLOCK_SCHEMA` columns, with one block per group of rows."""
    blocks = (profiles[rows] for rows in groups)
    profile_blobs = [
        block.astype(np.min_scalar_type(int(block.max()))).tobytes() for block in blocks
    ]
    unit_blobs = [units[rows].astype(np.int32).tobytes() for rows in groups]
    return {
        "units": pa.array(unit_blobs, pa.binary()),
        "profiles": pa.array(profile_blobs, pa.binary()),
    }


def _from_blocks(
    blocks: pa.RecordBatch | pa.Table, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Deserialize each block into its units and profiles."""
    for unit_blob, profile_blob in zip(
        blocks["units"].drop_null(), blocks["profiles"].drop_null()
    ):
        units = np.frombuffer(unit_blob.as_py(), np.int32)
        data = profile_blob.as_py()
        itemsize = len(data) // (len(units) * width)
        yield units, np.frombuffer(data, f"u{itemsize}").reshape(-1, width)


def _build_profiles(
    assigned_df: DataFrame, classes: np.ndarray, n_classes: int, n_buckets: int
) -> DataFrame:
    """Build packed profile blocks from neighbour lists that include each unlisted unit's `class`.

    A unit's profile counts its preceding and then its following neighbours by class, excluding
    itself. The last two columns hold its self-transition count and, if it is unlisted, its class.
    `classes` covers only listed units, so unlisted units emit per-class counts to their neighbours.
    """
    n_listed, width = len(classes), 2 * n_classes + 2
    # Unlisted neighbours map to a sentinel column that is dropped afterwards.
    class_lookup = np.append(classes, n_classes).astype(np.int16)

    def count_by_class(blobs: pa.BinaryArray) -> np.ndarray:
        records, lengths = unpack_neighbours(blobs)
        n_cells = len(blobs) * (n_classes + 1)
        flat_idx = np.arange(0, n_cells, n_classes + 1).repeat(lengths)
        flat_idx += class_lookup.take(records["unit"], mode="clip")
        return np.bincount(flat_idx, records["n"], n_cells).reshape(len(blobs), -1)[
            :, :-1
        ]

    def emit_updates(unlisted: pa.RecordBatch) -> Iterator[np.ndarray]:
        for side, offset in {"before": n_classes, "after": 0}.items():
            records, lengths = unpack_neighbours(unlisted[side])
            columns = (offset + unlisted["class"].to_numpy()).repeat(lengths)
            yield _sum_by_key(
                _make_counts(_encode_bigram_key(records["unit"], columns), records["n"])
            )

    def build_partial_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, CELLS_PER_COUNT // width):
            units = batch["unit"].to_numpy()
            sides = (batch["before"], batch["after"])
            profiles = np.column_stack(
                [*map(count_by_class, sides), batch["n_doubled"], batch["class"]]
            )
            buckets = units % n_buckets
            blocks = _to_blocks(units, profiles, group_indices(buckets)) | {
                "bucket": np.unique(buckets)
            }
            updates = _concat_counts(
                list(emit_updates(batch.filter(units >= n_listed)))
            )
            outputs = (
                _pack_by_bucket(updates, _decode_bigram_keys(updates)[0] % n_buckets),
                blocks,
            )
            combined = pa.concat_tables(
                map(pa.table, outputs), promote_options="default"
            )
            yield from combined.combine_chunks().to_batches()

    def merge_profiles(bucket: pa.Table) -> pa.Table:
        blocks = list(_from_blocks(bucket, width))
        updates = unpack(bucket["records"], COUNT)
        unit, column = _decode_bigram_keys(updates)
        units = np.unique(
            np.concatenate([unit, *(block_units for block_units, _ in blocks)])
        )
        flat_idx = units.searchsorted(unit) * width + column
        totals = np.zeros((len(units), width), np.int64)
        for block_units, profiles in blocks:
            totals[units.searchsorted(block_units)] = profiles
        np.add.at(totals.ravel(), flat_idx, updates["n"])
        block_size = max(1, CELLS_PER_BLOCK // n_classes**2)
        groups = [
            slice(start, start + block_size)
            for start in range(0, len(units), block_size)
        ]
        return pa.table(_to_blocks(units, totals, groups))

    partial_df = assigned_df.mapInArrow(
        build_partial_profiles, f"{PACKED_SCHEMA}, {BLOCK_SCHEMA}"
    )
    return apply_per_bucket(partial_df, merge_profiles, BLOCK_SCHEMA)


def _iter_profile_blocks(
    batch: pa.RecordBatch, classes: np.ndarray, n_classes: int
) -> Iterator[tuple]:
    """Yield (units, current classes, before, after, n_doubled) for each profile block."""
    for units, profiles in _from_blocks(batch, 2 * n_classes + 2):
        dense = profiles.astype(float)
        current = np.where(
            units < len(classes), classes.take(units, mode="clip"), dense[:, -1]
        )
        yield units, current.astype(np.int32), *np.hsplit(dense[:, :-2], 2), dense[
            :, -2
        ]


def _count_class_bigrams(
    profiles: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return the matrix of class-to-class bigram counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_classes, n_classes))
        for batch in batches:
            for _, current, _, after, n_doubled in _iter_profile_blocks(
                batch, classes, n_classes
            ):
                flat_idx = current[:, None] * n_classes + np.arange(n_classes)
                np.add.at(counts.ravel(), flat_idx.ravel(), after.ravel())
                np.add.at(counts, (current, current), n_doubled)
        flat_idx = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_idx, "n": counts.flat[flat_idx]})

    partial_df = profiles.mapInArrow(count_partition, "cell long, n double")
    flat_idx, totals = partial_df.groupBy("cell").sum("n").toArrow().columns
    bigrams = np.zeros((n_classes, n_classes))
    bigrams.flat[flat_idx.to_numpy()] = totals.to_numpy()
    return bigrams


class _ClusteringState(NamedTuple):
    """Class assignments for unlisted (`table`) and listed (`classes`) units, with their counts."""

    table: DataFrame
    classes: np.ndarray
    profiles: DataFrame
    bigrams: np.ndarray


def _reassign_heavy_units(
    state: _ClusteringState, heavy: HeavyUnits
) -> tuple[np.ndarray, np.ndarray]:
    """Reassign heavy units on the driver; return the listed units' classes and class bigrams."""
    classes = state.classes
    n_classes = len(state.bigrams)
    n_heavy = len(heavy.units)
    positions = build_position_index(heavy.units, len(classes))

    def select_heavy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for units, _, *counts in _iter_profile_blocks(batch, classes, n_classes):
                (heavy_idx,) = (positions.take(units, mode="clip") < n_heavy).nonzero()
                if len(heavy_idx):
                    rows = rows_to_lists(
                        np.column_stack([array[heavy_idx] for array in counts])
                    )
                    yield pa.record_batch(
                        {"place": positions[units[heavy_idx]], "row": rows}
                    )

    heavy_profiles = state.profiles.mapInArrow(
        select_heavy, "place long, row array<double>"
    ).toArrow()
    rows = heavy_profiles.sort_by("place")["row"].combine_chunks().flatten().to_numpy()
    return heavy.exchange(classes, state.bigrams, rows.reshape(-1, 2 * n_classes + 1))


def _reassign_light_units(
    state: _ClusteringState, heavy: HeavyUnits, sweep: int, downsample_factor: int
) -> DataFrame:
    """Reassign about 1 in `downsample_factor` light units; return (unit, class, moved) rows."""
    classes = state.classes
    bigrams = state.bigrams
    fixed_units = np.append(0, heavy.units)

    def reassign_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            assignments = []
            for units, current, *counts in _iter_profile_blocks(
                batch, classes, len(bigrams)
            ):
                sampled = (
                    assign_buckets(_encode_bigram_key(units, sweep), downsample_factor)
                    == 0
                ) & ~np.isin(units, fixed_units)
                best = current.copy()
                best[sampled] = best_classes(
                    bigrams, *(array[sampled] for array in (current, *counts))
                )
                assignments.append((units, best, best != current))
            yield pa.record_batch(
                [*map(np.concatenate, zip(*assignments))], ["unit", "class", "moved"]
            )

    return state.profiles.mapInArrow(
        reassign_partition, "unit int, class int, moved boolean"
    )


def cluster_units(
    lookup: WordLookup,
    n_listed: int,
    unlisted_words_df: DataFrame,
    n_tokens: int,
    n_classes: int,
    n_sweeps: int,
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Cluster units; return unlisted classes (DataFrame), listed classes (array) and class bigrams.

    `unlisted_words_df` holds (word, unit) for frequent words outside the lexicon. Parallel moves
    can conflict, so a pass that does not improve the likelihood is rolled back and the sampling
    rate is halved for later passes. Logs a warning if it does not converge within `n_sweeps`.
    """
    spark = unlisted_words_df.sparkSession
    n_buckets = bucket_count(spark, 2 * n_tokens, BIGRAMS_PER_BUCKET)
    encoded_df = lookup.answered(unlisted_words_df.withColumnRenamed("unit", "value"))
    partial_df = materialize(_count_partial_bigrams(encoded_df, n_buckets))
    n_updates_expr = f"sum(if(unit < {n_listed}, 0, length(before) + length(after))) / {NEIGHBOUR.itemsize}"
    lists_df = _build_neighbour_lists(partial_df, n_listed, n_buckets)
    neighbours_df, n_units, n_updates = materialize_with_metrics(
        lists_df, "count(*)", n_updates_expr
    )
    release(partial_df)
    n_shards = bucket_count(
        spark, 2 * n_classes * n_units + n_updates, BIGRAMS_PER_BUCKET
    )
    listed_df = neighbours_df.filter(col("unit") < n_listed).withColumn("class", lit(0))
    unlisted_df = neighbours_df.filter(col("unit") >= n_listed)
    heavy = HeavyUnits.of(listed_df, n_listed)

    def compute_state(classes_df: DataFrame, classes: np.ndarray) -> _ClusteringState:
        assigned_df = listed_df.unionByName(
            unlisted_df.join(classes_df.select("unit", "class"), "unit")
        )
        profiles = materialize(
            _build_profiles(assigned_df, classes, n_classes, n_shards)
        )
        return _ClusteringState(
            classes_df,
            classes,
            profiles,
            _count_class_bigrams(profiles, classes, n_classes),
        )

    classes = np.append(0, 1 + np.arange(n_listed - 1) % (n_classes - 1)).astype(
        np.int16
    )
    round_robin_expr = f"if(unit = 0, 0, 1 + (unit - 1) % {n_classes - 1}) AS class"
    state = compute_state(
        materialize(neighbours_df.selectExpr("unit", round_robin_expr)), classes
    )
    downsample_factor = 1
    initial_ll = last_ll = log_likelihood(state.bigrams)
    for sweep in range(n_sweeps):
        classes, bigrams = _reassign_heavy_units(state, heavy)
        heavy_ll = candidate_ll = log_likelihood(bigrams)
        if heavy_ll - last_ll > RECOUNT_SHARE * (heavy_ll - initial_ll):
            release(state.profiles)
            state = compute_state(state.table, classes)
        classes_df, n_moved = materialize_with_metrics(
            _reassign_light_units(state, heavy, sweep, downsample_factor),
            "count_if(moved)",
        )
        if n_moved:
            moved = classes_df.filter(f"moved AND unit < {n_listed}").toArrow()
            candidate_classes = classes.copy()
            candidate_classes[moved["unit"].to_numpy()] = moved["class"].to_numpy()
            discarded = candidate = compute_state(classes_df, candidate_classes)
            if (candidate_ll := log_likelihood(candidate.bigrams)) > heavy_ll:
                discarded, state, classes = state, candidate, candidate_classes
            else:
                downsample_factor *= 2
            release(discarded.table, discarded.profiles)
        if (classes != state.classes).any():
            release(state.profiles)
            state = compute_state(state.table, classes)
        ll_change = heavy_ll - last_ll + abs(candidate_ll - heavy_ll)
        last_ll = log_likelihood(state.bigrams)
        log.info(
            "Sweep %d reached log likelihoods of %.1f and %.1f.",
            sweep + 1,
            heavy_ll,
            last_ll,
        )
        if ll_change <= SETTLED_SHARE * (last_ll - initial_ll):
            break
    else:
        log.warning(
            "The exchange had not settled after %d sweeps; raise `n_sweeps`.", n_sweeps
        )
    release(neighbours_df, state.profiles)
    return state.table, state.classes, state.bigrams
