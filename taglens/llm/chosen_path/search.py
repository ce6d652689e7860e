"""Task-local search of Chosen Path subtrees, using the full shingle sets."""

from collections.abc import Sequence

import numpy as np

from taglens.llm.arrays import group_indices, lengths_to_offsets, segment_ids
from taglens.llm.chosen_path.forest import MAX_DEPTH, ChosenPathForest

# Nodes with at most this many members outside their largest group are compared exhaustively.
SMALL_NODE_SIZE = 32


class _SharedShingles:
    """Index of the shingles that occur in at least two of a node's sets."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(shingles) for shingles in sets])
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        self._n_distinct = len(doc_freqs)
        self._shingle, self._owner = (
            shingle_ids[is_shared],
            segment_ids(self.sizes)[is_shared],
        )
        self.n_shared = np.bincount(self._owner, minlength=len(sets))
        self.mean_uses = (
            np.bincount(self._owner, doc_freqs[self._shingle], len(sets)) / self.sizes
        )
        self._starts = lengths_to_offsets(self.n_shared)

    def intersections(self, query_idx: int) -> np.ndarray:
        """Return the intersection size between the set at `query_idx` and each other set."""
        in_query = np.zeros(self._n_distinct, bool)
        in_query[
            self._shingle[self._starts[query_idx] : self._starts[query_idx + 1]]
        ] = True
        return np.bincount(
            self._owner[in_query[self._shingle]], minlength=len(self.sizes)
        )


class NodeSearch:
    """Merges groups of similar sets with union-find, skipping nodes that contain only one group."""

    def __init__(
        self, forest: ChosenPathForest, sets: Sequence[np.ndarray], groups: np.ndarray
    ):
        self._forest, self._sets = forest, sets
        self._group_ids, self._group = np.unique(groups, return_inverse=True)
        self._parent = np.arange(len(self._group_ids))
        self._exhausted: set[bytes] = set()

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of non-root groups and the root (minimum) id each was merged into."""
        roots = self._roots(self._parent)
        is_merged = roots != np.arange(len(roots))
        return self._group_ids[is_merged], self._group_ids[roots[is_merged]]

    def _roots(self, groups: np.ndarray) -> np.ndarray:
        while ((parents := self._parent[groups]) != groups).any():
            groups = parents
        return groups

    def _groups_of(self, members: np.ndarray) -> np.ndarray:
        groups = self._group[members] = self._roots(self._group[members])
        return groups

    def _compare_with_all(
        self, members: np.ndarray, overlaps: _SharedShingles, query_idx: int
    ) -> None:
        n_common = overlaps.intersections(query_idx)
        is_match = self._forest.is_similar(
            n_common, overlaps.sizes + overlaps.sizes[query_idx] - n_common
        )
        is_match[query_idx] = True
        groups = self._groups_of(members[is_match])
        self._parent[groups] = groups.min()

    def search(self, members: np.ndarray, node: int, depth: int) -> None:
        """Find similar sets in a node and merge their groups. `members` holds the set indices."""
        if (
            members.tobytes() in self._exhausted
            or np.ptp(self._groups_of(members)) == 0
        ):
            return
        overlaps = _SharedShingles([self._sets[member] for member in members])
        # Prune sets whose overlap with all other sets combined is too small to match any one of them.
        candidates = np.flatnonzero(
            self._forest.is_similar(overlaps.n_shared, overlaps.sizes)
        )
        if len(candidates) > 1:
            # Compare the most central set now, since it would collide with others in most branches.
            central_idx = candidates[overlaps.mean_uses[candidates].argmax()]
            self._compare_with_all(members, overlaps, central_idx)
            candidates = candidates[candidates != central_idx]
            groups = self._groups_of(members[candidates])
            minority_candidates = candidates[groups != np.bincount(groups).argmax()]
            if len(minority_candidates) > SMALL_NODE_SIZE and depth < MAX_DEPTH:
                self._branch(members[candidates], node, depth)
                return
            for candidate in minority_candidates:
                self._compare_with_all(members, overlaps, candidate)
        self._exhausted.add(members.tobytes())

    def _branch(self, members: np.ndarray, node: int, depth: int) -> None:
        sets = [self._sets[member] for member in members]
        for children in self._forest.descend(sets, [node], 1).T:
            for indices in group_indices(children):
                if len(indices) > 1:
                    self.search(members[indices], int(children[indices[0]]), depth + 1)
