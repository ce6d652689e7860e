"""Count unigram model tokens by dynamic programming (Viterbi) over a trie of pre-tokens.

The best segmentation of a prefix does not depend on what follows it. Each task therefore builds a
trie of its distinct pre-tokens and computes one forward score per node, level by level. A terminal
node holds its pre-token's token count, and a text's count is the sum over its pre-tokens.

To bound the trie's depth, long pre-tokens are processed in chunks. Every segmentation has a token
boundary either at each split point or at the start of a partial match that crosses it. Chunks span
these candidate boundaries, and the lowest-cost path of chunks is the best overall segmentation.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from taglens.llm.arrays import (
    get_string_buffers,
    group_indices,
    lengths_to_offsets,
    segment_ids,
    ranges,
    text_batches,
)
from taglens.llm.corpus import document_texts
from taglens.llm.encoding import tokenizer_path
from taglens.llm.words import Words
from taglens.session import PortableBroadcast

PIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_START = "▁".encode()

BYTES_BETWEEN_CUTS = 512
TEXT_BYTES_PER_TRIE = 8 * 2**20

# A cost packs a fixed-point negative log-likelihood (NLL) in the high bits and a token count in the
# low bits. The minimum cost is thus the most likely segmentation, with ties going to fewer tokens.
STEPS_PER_NAT = 2**20
COUNT_BITS = 16
# Byte fallback penalty in nats, relative to the log probability of the rarest piece.
FALLBACK_PENALTY = 10.0
NO_PIECE = 2**60


def _encode_cost(log_prob: float) -> int:
    return round(-log_prob * STEPS_PER_NAT) << COUNT_BITS | 1


@dataclass(frozen=True)
class UnigramModel:
    """A trie of pieces. Edge `i` has the key `256 * state + byte` and leads to state `i + 1`."""

    edges: np.ndarray
    costs: np.ndarray
    longest_piece: int

    @classmethod
    def of(cls, log_probs: Mapping[str, float]) -> Self:
        """Build a model from pieces and their natural log probabilities, with byte fallback."""
        fallback = _encode_cost(min(log_probs.values(), default=0.0) - FALLBACK_PENALTY)
        states = {byte: byte + 1 for byte in range(256)}
        costs = dict.fromkeys(states.values(), fallback)
        for piece, log_prob in log_probs.items():
            state = 0
            for byte in piece.encode():
                state = states.setdefault(256 * state + byte, len(states) + 1)
            costs[state] = _encode_cost(log_prob)
        state_costs = [costs.get(state, NO_PIECE) for state in range(len(states) + 1)]
        max_length = max((len(piece.encode()) for piece in log_probs), default=1)
        return cls(np.array(list(states)), np.array(state_costs), max_length)

    @classmethod
    def load(cls, model_file: str = PIECE_MODEL_FILE) -> Self:
        """Load a SentencePiece model, converting BPE rank scores to Zipf log probabilities."""
        model = SentencePieceProcessor(model_file=str(tokenizer_path(model_file)))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        if (scores == scores.round()).all():
            zipf_weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(zipf_weights / zipf_weights.sum())
        return cls.of(dict(zip(model.id_to_piece(ids), scores.tolist())))

    @cached_property
    def _edge_index(self) -> pd.Index:
        return pd.Index(self.edges)

    def _follow(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, byte) pair, or 0 if there is no transition."""
        return self._edge_index.get_indexer(256 * states + next_bytes) + 1

    def best_costs(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the cost of the best segmentation of each slice of `data`.

        Each node in the trie of slices tracks its partial piece matches. A match consists of a
        model state and the forward cost at the node where the match started.
        """
        terminal_costs = np.zeros(len(starts), np.int64)
        slices_by_length = {
            lengths[group[0]]: group for group in group_indices(lengths)
        }
        starts, start_ids = np.unique(starts, return_inverse=True)
        max_lengths = np.zeros(len(starts), np.int64)
        np.maximum.at(max_lengths, start_ids, lengths)
        active = np.arange(len(starts))
        node_ids = np.zeros(len(starts), np.int64)
        n_matches = np.array([1])
        states = np.array([0])
        start_costs = np.array([0])
        for depth in range(lengths.max(initial=0)):
            edge_keys = 256 * node_ids + data[starts[active] + depth]
            nodes, node_ids = np.unique(edge_keys, return_inverse=True)
            parent, byte = np.divmod(nodes, 256)
            parent_matches = ranges(
                lengths_to_offsets(n_matches)[parent], n_matches[parent]
            )
            match_nodes = segment_ids(n_matches[parent])
            states = self._follow(states[parent_matches], byte[match_nodes])
            valid = np.flatnonzero(states)
            states = states[valid]
            start_costs = start_costs[parent_matches[valid]]
            n_matches = np.bincount(match_nodes[valid])
            offsets = lengths_to_offsets(n_matches)[:-1]
            forward = np.minimum.reduceat(start_costs + self.costs[states], offsets)
            # A new piece may begin at every node.
            states = np.insert(states, offsets, 0)
            start_costs = np.insert(start_costs, offsets, forward)
            n_matches += 1
            if (done := slices_by_length.get(depth + 1)) is not None:
                terminal_costs[done] = forward[
                    node_ids[active.searchsorted(start_ids[done])]
                ]
                is_active = max_lengths[active] > depth + 1
                active = active[is_active]
                node_ids = node_ids[is_active]
        return terminal_costs

    def _open_matches(self, data: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """Return a mask where [i, d] means a piece may start d bytes before split i and cross it."""
        is_open = np.zeros((len(splits), self.longest_piece), bool)
        split_ids, lookback = np.nonzero(~is_open)
        states = np.zeros(len(split_ids), np.int64)
        for depth in range(self.longest_piece):
            states = self._follow(states, data[splits[split_ids] - lookback + depth])
            at_split = (states > 0) & (lookback == depth)
            active = (states > 0) & (lookback > depth)
            is_open[split_ids[at_split], depth] = True
            split_ids = split_ids[active]
            lookback = lookback[active]
            states = states[active]
        return is_open

    def _legs(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each chunk's start and end offsets, and whether it starts its pre-token."""
        spacing = max(BYTES_BETWEEN_CUTS, self.longest_piece)
        n_parts = -(-np.diff(offsets) // spacing)
        word_ids = segment_ids(n_parts)
        part_index = ranges(np.zeros_like(n_parts), n_parts)
        splits = np.append(offsets[word_ids] + spacing * part_index, offsets[-1])
        interior = np.flatnonzero(part_index)
        split_ids, lookback = np.nonzero(
            self._open_matches(data, splits[interior])[:, 1:]
        )
        bounds = np.sort(np.append(splits, splits[interior[split_ids]] - lookback - 1))
        n_bounds = 1 + np.bincount(interior[split_ids], minlength=len(splits))
        part = segment_ids(n_bounds)[1:] - 1
        starts = bounds[ranges(lengths_to_offsets(n_bounds)[part], n_bounds[part])]
        return (
            starts,
            bounds[1:].repeat(n_bounds[part]),
            (part_index[part] == 0).repeat(n_bounds[part]),
        )

    def score_words(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's token count and its NLL scaled by `STEPS_PER_NAT`."""
        data, offsets = get_string_buffers(
            pc.binary_join_element_wise(WORD_START, words, b"")
        )
        starts, ends, is_first = self._legs(data, offsets)
        # Keep NLL and token count separate from here on: a long path's packed cost could overflow.
        packed = self.best_costs(data, starts, ends - starts)
        costs = np.column_stack(np.divmod(packed, 1 << COUNT_BITS))
        bounds, end_ids = np.unique(ends, return_inverse=True)
        forward = np.full((len(bounds), 2), NO_PIECE)
        forward[end_ids[is_first]] = costs[is_first]
        remaining = (
            bounds.searchsorted(starts[~is_first]),
            end_ids[~is_first],
            costs[~is_first],
        )
        for start, end, cost in zip(*remaining):
            forward[end] = min(forward[end].tolist(), (forward[start] + cost).tolist())
        scaled_nll, counts = forward[bounds.searchsorted(offsets[1:])].T
        return counts, scaled_nll


def count_unigram_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return (doc_id, n_words, n_tokens, log_prob) for each text's most likely segmentation.

    A pre-token is a word prefixed with the word-start marker. Out-of-vocabulary bytes count as one
    token each, and ties go to the segmentation with the fewest tokens. A null, empty or blank text
    has no tokens and a `log_prob` of 0. Rows with the same id are treated as one document. No text
    is shuffled.
    """
    broadcast_model = PortableBroadcast(docs.sparkSession, model)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, TEXT_BYTES_PER_TRIE):
            words = Words.split(batch["text"])
            counts, scaled_nll = broadcast_model.value.score_words(words.distinct)
            columns = {
                "doc_id": batch["doc_id"],
                "n_words": words.lengths,
                "n_tokens": words.sum_per_text(counts),
                "log_prob": -words.sum_per_text(scaled_nll) / STEPS_PER_NAT,
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, n_words long, n_tokens long, log_prob double"
    return document_texts(docs).mapInArrow(count_tokens, schema)
