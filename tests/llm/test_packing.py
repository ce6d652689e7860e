"""Test best-fit packing with worked examples, a naive reference and end-to-end invariants."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException

from taglens.llm.encoding import TOKEN_SCHEMA
from taglens.llm.packing import (
    pack_best_fit,
    fill_sequences,
    pack_sequences,
    pack_tokens,
    training_costs,
)
from tests.helpers import rows_of, shuffled_columns

SCHEMA = "doc_id long, n_tokens long"


def test_assigns_item_to_best_fitting_bin():
    bins, positions, capacities = pack_best_fit([12, 9, 9, 2], {20: 20})
    assert (bins, positions, capacities) == ([0, 1, 1, 1], [0, 0, 9, 18], [20, 20])


def test_bins_open_at_cheapest_capacity_and_shrink_to_fit():
    assert pack_best_fit([4, 4, 4], {4: 5, 8: 8, 16: 20})[2] == [8, 4]
    assert pack_best_fit([4, 4, 4], {4: 3, 8: 8, 16: 20})[2] == [4, 4, 4]
    assert pack_best_fit([9, 4, 3], {4: 3, 8: 8, 16: 20})[2] == [16]
    assert pack_best_fit([6, 6, 6], {6: 7, 10: 10})[2] == [6, 6, 6]


def reference_packing(sizes, costs):
    """Compute the expected `pack_sequences` rows for one group by scanning all bins for each chunk."""
    max_capacity = max(costs)
    chunks = [
        (doc_id, offset, min(size - offset, max_capacity))
        for doc_id, size in enumerate(sizes)
        for offset in range(0, size, max_capacity)
    ]
    chunks.sort(key=lambda chunk: -chunk[2])
    capacities, loads, placements = [], [], []
    for index, (doc_id, offset, size) in enumerate(chunks):
        if all(capacity - load < size for capacity, load in zip(capacities, loads)):
            remaining_tokens = sum(chunk[2] for chunk in chunks[index:])
            capacities.append(
                min(
                    (costs[n] / min(n, remaining_tokens), n) for n in costs if n >= size
                )[1]
            )
            loads.append(0)
        free_space = [
            (capacity - load, bin_id)
            for bin_id, (capacity, load) in enumerate(zip(capacities, loads))
        ]
        _, bin_id = min(candidate for candidate in free_space if candidate[0] >= size)
        placements.append((bin_id, loads[bin_id], doc_id, offset, size))
        loads[bin_id] += size
    final_capacities = [
        min((costs[n], n) for n in costs if n >= load)[1] for load in loads
    ]
    return sorted(
        (bin_id, final_capacities[bin_id], *rest) for bin_id, *rest in placements
    )


@pytest.mark.parametrize(
    "costs", [training_costs(), {300: 500, 700: 650, 1_000: 1_200}]
)
def test_packing_matches_naive_best_fit(spark, costs):
    sizes = (np.random.default_rng(2).lognormal(5.5, 1.5, 600).astype(int) + 1).tolist()
    packed = pack_sequences(
        spark.createDataFrame(list(enumerate(sizes)), SCHEMA), costs
    )
    assert rows_of(packed) == reference_packing(sizes, costs)


def test_packs_each_token_exactly_once_with_high_utilization(spark):
    sizes = np.random.default_rng(9).lognormal(6.3, 1.2, 5_000).astype(int) + 1
    sizes[:3] = 8_192, 8_193, 100_000
    lengths = spark.createDataFrame(
        pd.DataFrame({"doc_id": range(len(sizes)), "n_tokens": sizes})
    )
    packed = pack_sequences(lengths, pieces_per_group=1_000)
    packed_after_repartition = pack_sequences(
        lengths.repartition(5), pieces_per_group=1_000
    )
    assert rows_of(packed) == rows_of(packed_after_repartition)

    chunks = packed.toArrow().to_pandas().sort_values(["doc_id", "doc_offset"])
    by_doc = chunks.groupby("doc_id").n_tokens
    assert (list(by_doc.sum()), list(by_doc.size())) == (
        list(sizes),
        list(-(-sizes // 8_192)),
    )
    assert (by_doc.cumsum() - chunks.n_tokens == chunks.doc_offset).all()

    chunks = chunks.sort_values(["sequence_id", "position"])
    by_sequence = chunks.groupby("sequence_id").n_tokens
    assert (by_sequence.cumsum() - chunks.n_tokens == chunks.position).all()
    allowed_capacities = np.array(sorted(training_costs()))
    min_capacities = allowed_capacities[
        allowed_capacities.searchsorted(by_sequence.transform("sum"))
    ]
    assert (chunks.capacity == min_capacities).all()
    assert sizes.sum() / chunks.groupby("sequence_id").capacity.first().sum() > 0.99


def test_skips_documents_without_tokens_and_breaks_ties_by_doc_id(spark):
    rows = [(5, 3), (4, 3), (4, 3), (3, 0), (2, None), (1, -7), (None, 3)]
    packed = pack_sequences(spark.createDataFrame(rows, SCHEMA), {8: 8})
    assert rows_of(packed) == [(0, 8, 0, 4, 0, 3), (0, 8, 3, 5, 0, 3)]


def make_token_documents(spark, sizes):
    """Create documents numbered from 1, with consecutive token IDs starting at `100 * doc_id`."""
    rows = [
        (doc_id, size, list(range(100 * doc_id, 100 * doc_id + size)))
        for doc_id, size in enumerate(sizes, 1)
    ]
    return spark.createDataFrame(rows, TOKEN_SCHEMA)


def test_fill_sequences_concatenates_chunks_in_order_and_pads(spark):
    tokens = make_token_documents(spark, [1, 2, 2, 3, 3, 5, 7, 8, 9, 30] * 5)
    chunks = pack_sequences(tokens, {4: 5, 8: 8})
    expected = {}
    for chunk in chunks.orderBy("position").collect():
        empty_sequence = [-1] * chunk.capacity, [], []
        ids, doc_ids, lengths = expected.setdefault(chunk.sequence_id, empty_sequence)
        first_id = 100 * chunk.doc_id + chunk.doc_offset
        ids[chunk.position : chunk.position + chunk.n_tokens] = range(
            first_id, first_id + chunk.n_tokens
        )
        doc_ids.append(chunk.doc_id)
        lengths.append(chunk.n_tokens)
    filled = fill_sequences(chunks, tokens, pad_id=-1).collect()
    assert {row.sequence_id: row[1:] for row in filled} == expected
    assert any(len(row.doc_ids) > 1 for row in filled)
    assert fill_sequences(chunks.limit(0), tokens).isEmpty()


def test_pack_tokens_matches_pack_then_fill_and_shuffles_ids_once(spark):
    tokens = make_token_documents(spark, [1, 2, 2, 3, 3, 5, 7, 8, 9, 30] * 5)
    expected = fill_sequences(
        pack_sequences(tokens, {4: 5, 8: 8}, 16), tokens, pad_id=-1
    )
    invalid_docs = spark.createDataFrame(
        [(None, 1, [5]), (98, None, None), (99, 0, [])], TOKEN_SCHEMA
    )
    filled = pack_tokens(
        tokens.union(invalid_docs).union(tokens), {4: 5, 8: 8}, 16, pad_id=-1
    )
    assert rows_of(filled) == rows_of(expected)
    assert shuffled_columns(pack_tokens(tokens)).count("ids:array<int>") == 1


@pytest.mark.parametrize("stored_sizes", [[3], [3, 4]])
def test_fill_sequences_raises_on_missing_token_ids(spark, stored_sizes):
    chunks = pack_sequences(make_token_documents(spark, [3, 5]), {8: 8})
    with pytest.raises(SparkRuntimeException, match="too few ids for document 2"):
        fill_sequences(chunks, make_token_documents(spark, stored_sizes)).collect()
