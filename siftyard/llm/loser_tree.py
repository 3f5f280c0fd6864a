"""K-way string merge using a loser tree that skips known longest common prefixes (LCPs)."""

from collections.abc import Sequence

_EXHAUSTED = -1


def merge_runs(
    keys: Sequence[bytes], run_lcps: Sequence[int], bounds: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Return the key indexes in sorted order and each key's LCP length with its predecessor.

    ``keys`` is a concatenation of non-empty sorted runs delimited by ``bounds``. ``run_lcps`` holds
    each key's LCP length with the previous key in its run, or 0 for the first key of a run.

    Each tree node stores the loser of its comparison, and ``lcps`` stores that key's LCP length
    with the winner. All LCPs on the last winner's path are therefore relative to that winner, so
    of two such keys the one with the longer LCP sorts first. Bytes are compared only on a tie,
    starting after the known prefix (Bingmann, Eberle and Sanders, 2017).
    """
    num_runs, sentinel = len(bounds) - 1, len(keys)
    lcps = [*run_lcps, _EXHAUSTED]
    run_ids = [
        run for run in range(num_runs) for _ in range(bounds[run], bounds[run + 1])
    ]

    def break_tie(left: int, right: int) -> tuple[int, int]:
        a, b, pos = keys[left], keys[right], lcps[left]
        end = min(len(a), len(b))
        while pos < end and a[pos] == b[pos]:
            pos += 1
        if a[pos] > b[pos] if pos < end else pos < len(a):
            left, right = right, left
        lcps[right] = pos
        return left, right

    losers = [sentinel] * num_runs
    winners = [sentinel] * num_runs + list(bounds[:-1])
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = break_tie(
            winners[2 * node], winners[2 * node + 1]
        )

    order = []
    winner = winners[1] if num_runs else sentinel
    while winner != sentinel:
        order.append(winner)
        run = run_ids[winner]
        winner = winner + 1 if winner + 1 < bounds[run + 1] else sentinel
        winner_lcp, node = lcps[winner], num_runs + run
        while node := node >> 1:
            opponent = losers[node]
            if lcps[opponent] > winner_lcp:
                winner, losers[node], winner_lcp = opponent, winner, lcps[opponent]
            elif lcps[opponent] == winner_lcp != _EXHAUSTED:
                winner, losers[node] = break_tie(winner, opponent)
    return order, [lcps[index] for index in order]
