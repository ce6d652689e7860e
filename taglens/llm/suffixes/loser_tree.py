"""K-way merge of sorted string runs that avoids re-comparing known common prefixes.

Implements the LCP loser tree of Bingmann, Eberle and Sanders (2017). Each node stores the loser of
its comparison and the length of its longest common prefix (LCP) with the winner. An incoming
string's LCP is relative to the same string, so the longer LCP wins without a string comparison.
Strings are compared only when the LCPs are equal, starting after the common prefix.
"""

from collections.abc import Iterator, Sequence

EXHAUSTED = (b"", -1)


def merge_runs(
    runs: Sequence[Iterator[tuple[bytes, int]]],
) -> Iterator[tuple[int, int]]:
    """Yield (run index, LCP with the previous string) for each string in sorted order.

    Each run must be non-empty and yield (string, LCP with its predecessor in the run).
    """
    n_runs = len(runs)
    heads = [next(run)[0] for run in runs]

    def compare_heads(
        left_run: int, right_run: int, known_lcp: int
    ) -> tuple[int, int, int]:
        """Return (winner, loser, LCP) for two runs whose heads share `known_lcp` leading bytes."""
        left, right = heads[left_run], heads[right_run]
        end = min(len(left), len(right))
        left_tail = int.from_bytes(left[known_lcp:end])
        right_tail = int.from_bytes(right[known_lcp:end])
        pair_lcp = end - ((left_tail ^ right_tail).bit_length() + 7) // 8
        if left_tail < right_tail or pair_lcp == len(left):
            return left_run, right_run, pair_lcp
        return right_run, left_run, pair_lcp

    winners = [0] * n_runs + list(range(n_runs))
    losers, loser_lcps = [0] * n_runs, [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        result = compare_heads(winners[2 * node], winners[2 * node + 1], 0)
        winners[node], losers[node], loser_lcps[node] = result

    run, lcp = winners[1], 0
    while lcp >= 0:
        yield run, lcp
        heads[run], lcp = next(runs[run], EXHAUSTED)
        node = (run + n_runs) >> 1
        while node:
            stored_lcp = loser_lcps[node]
            if stored_lcp > lcp:
                run, losers[node] = losers[node], run
                lcp, loser_lcps[node] = stored_lcp, lcp
            elif stored_lcp == lcp >= 0:
                run, losers[node], loser_lcps[node] = compare_heads(
                    run, losers[node], lcp
                )
            node >>= 1
