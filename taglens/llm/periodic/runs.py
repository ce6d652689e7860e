"""Find document-level runs by processing tiles independently and merging their fragments."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    octet_length,
    sort_array,
    struct,
    when,
)

from taglens.functions.batches import explode_lists
from taglens.llm.arrays import (
    SMALL_BATCH_CONF,
    TEXT_BYTES_PER_BATCH,
    get_string_buffers,
    lengths_to_offsets,
    segment_sums,
    text_batches,
    to_binary_array,
)
from taglens.llm.corpus import document_texts, unpack_carried
from taglens.llm.periodic.tiles import (
    FRAGMENT_COLUMNS,
    TILE_SCHEMA,
    RunRule,
    split_into_tiles,
    find_runs_in_tiles,
)
from taglens.session import default_settings
from taglens.sources.scratch import materialize

TILE_WORDS = 4_096

# Tiles of texts above this size are repartitioned across the cluster. Others are not shuffled.
SPREAD_BYTES = TEXT_BYTES_PER_BATCH


def _build_tiles(texts: DataFrame, rule: RunRule, tile_words: int) -> DataFrame:
    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            yield from split_into_tiles(batch, rule, tile_words)

    is_long = octet_length("text") > SPREAD_BYTES
    short_df, long_df = (
        texts.filter(cond).mapInArrow(tile_batches, TILE_SCHEMA)
        for cond in (~is_long, is_long)
    )
    return short_df.union(long_df.repartition("doc_id", "octave", "offset"))


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge fragments overlapping by a full period. Distinct runs of one period overlap by less."""
    window = Window.partitionBy("doc_id", "period").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    run_start = when(
        prev_max_end.isNull() | (prev_max_end - col("start") < col("period")),
        col("start"),
    )
    return (
        fragments.withColumn("opens", run_start)
        .withColumn("start", F.max("opens").over(window))
        .groupBy("doc_id", "period", "start")
        .agg(expr("max(end) - start AS length"))
        .select("doc_id", "start", "length", "period")
    )


def _find_periodic_runs(texts: DataFrame, rule: RunRule, tile_words: int) -> DataFrame:
    def find_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (find_runs_in_tiles(tiles, rule) for tiles in batches)

    tiles = _build_tiles(texts.select("doc_id", "text"), rule, tile_words)
    fragments = tiles.mapInArrow(
        find_fragments, ", ".join(f"{name} long" for name in FRAGMENT_COLUMNS)
    )
    with default_settings(texts.sparkSession, SMALL_BATCH_CONF):
        return materialize(_merge_fragments(fragments))


def find_runs(
    docs: DataFrame, rule: RunRule = RunRule(), tile_words: int = TILE_WORDS
) -> DataFrame:
    """Return (doc_id, start, length, period) for every run, in words, with a zero-based start.

    A run is a span with minimal period `period` that satisfies `rule` and cannot be extended in
    either direction. Runs may overlap and nest. Words are compared exactly. A null or empty text
    has no runs, and rows with the same id are treated as one document.
    `tile_words` controls how the work is split and never affects the result.
    """
    return _find_periodic_runs(document_texts(docs), rule, tile_words)


def _word_end_offsets(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the exclusive end byte offset of each word in the texts delimited by `edges`."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.append(in_word, False)
    continues_word[edges] = False
    return np.flatnonzero(in_word & ~continues_word[1:]) + 1


def _collapse_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, byte_offsets = get_string_buffers(batch["text"])
    data = data[byte_offsets[0] : byte_offsets[-1]]
    byte_offsets = byte_offsets - byte_offsets[0]
    word_ends = _word_end_offsets(data, byte_offsets)
    word_offsets = word_ends.searchsorted(byte_offsets, "right")
    doc_indices, runs = explode_lists(batch["runs"])
    start, length, period = (
        runs.field(name).to_numpy() for name in ("start", "length", "period")
    )
    coverage_deltas = np.zeros(len(word_ends) + 1, np.int32)
    np.add.at(coverage_deltas, word_offsets[doc_indices] + start + period, 1)
    np.add.at(coverage_deltas, word_offsets[doc_indices] + start + length, -1)
    is_dropped = coverage_deltas.cumsum() > 0
    keep_mask = ~is_dropped.repeat(np.diff(word_ends, prepend=0, append=len(data)))
    collapsed = to_binary_array(
        data[keep_mask],
        lengths_to_offsets(segment_sums(keep_mask, np.diff(byte_offsets))),
    )
    return (
        batch.drop_columns("text")
        .append_column("n_words", pa.array(np.diff(word_offsets)))
        .append_column(
            "n_dropped", pa.array(segment_sums(is_dropped[:-1], np.diff(word_offsets)))
        )
        .append_column("collapsed", collapsed.view(pa.string()))
    )


def collapse_runs(
    docs: DataFrame,
    rule: RunRule = RunRule(),
    tile_words: int = TILE_WORDS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Collapse every run in each document to a single period.

    A word and its preceding whitespace are dropped if the word is in any run past that run's first
    period. Everything else is preserved, so `collapsed` equals the input if there are no runs, and
    is empty for a null text. Also returns `runs` (sorted by start and period), `n_words`,
    `n_dropped` and the `carry` columns.
    """

    def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_collapse_batch, text_batches(batches))

    texts = document_texts(docs, carry)
    # A text has fewer runs than words, so the collected list is bounded by the text's size.
    sorted_runs = sort_array(collect_list(struct("start", "period", "length"))).alias(
        "runs"
    )
    runs = (
        _find_periodic_runs(texts, rule, tile_words).groupBy("doc_id").agg(sorted_runs)
    )
    # Force a sort-merge join: `runs` grows with the corpus and must not be broadcast.
    joined = texts.join(runs.hint("merge"), "doc_id", "left")
    joined = joined.withColumn("runs", coalesce("runs", array()))
    schema = f"{joined.drop('text').schema.toDDL()}, n_words long, n_dropped long, collapsed string"
    return unpack_carried(joined.mapInArrow(collapse_batches, schema))
