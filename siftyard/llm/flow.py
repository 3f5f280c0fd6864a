"""Allocate a token budget across sources and fill it from document pools using min-cost flow."""

from collections import Counter, defaultdict
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
# The sources that every document in a pool belongs to.
Pattern = tuple[Source, ...]
Arc = tuple[Pattern, Source]

# Each epoch over a pool is split into this many steps of increasing cost.
STEPS_PER_EPOCH = 8


def allocate_capped_shares(
    budget: float, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict[Source, float]:
    """Split the budget by weight, redistributing any excess over a cap to the other sources."""
    shares = dict.fromkeys(caps, 0.0)
    remaining_budget = Fraction(budget)
    active_weights = {
        source: Fraction(weights[source]) for source in caps if weights.get(source)
    }
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        share = min(
            remaining_budget * active_weights[source] / remaining_weight, caps[source]
        )
        shares[source] = float(share)
        remaining_budget = remaining_budget - share
        remaining_weight = remaining_weight - active_weights[source]
    return shares


def solve_min_cost_flow(
    supply: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Compute a min-cost maximum flow of tokens from pools to the quotas of their sources.

    Each pool is fed by parallel arcs of increasing cost, one per epoch step, so the cost of
    repeating data is convex. All other arcs have zero cost. The shortest augmenting path is
    therefore any path from the cheapest step that still has one, and successive shortest paths
    reduces to processing the steps in order. The flow is optimal for any increasing step costs.
    """
    network = _FlowNetwork(quotas)
    active_pools = list(supply)
    for step in range(max_epochs * STEPS_PER_EPOCH):
        pools, active_pools = active_pools, []
        for pool in pools:
            size = supply[pool]
            capacity = (
                size * (step + 1) // STEPS_PER_EPOCH - size * step // STEPS_PER_EPOCH
            )
            while capacity and (path := network.augmenting_path(pool)):
                capacity -= network.augment(path, capacity)
            if not capacity:
                active_pools.append(pool)
    return {pool: network.routes(pool) for pool in supply}


class _FlowNetwork:
    """The current flow, with its residual graph contracted to the sources.

    Searches visit sources rather than pools, since there can be exponentially more pools.
    """

    def __init__(self, quotas: Mapping[Source, int]):
        self._lacking = Counter(quotas)
        self._drawn: Counter[Arc] = Counter()
        # For each pair of sources, the pools whose flow to the first can be rerouted to the second.
        self._detours: dict[Source, dict[Source, list[Pattern]]] = defaultdict(dict)
        # Sources that cannot reach an unmet quota. No augmenting path visits them, so this is final.
        self._closed: set[Source] = set()

    def routes(self, pool: Pattern) -> dict[Source, int]:
        """Return the number of tokens the pool sends to each source, omitting zero flows."""
        return {
            source: self._drawn[pool, source]
            for source in pool
            if self._drawn[pool, source]
        }

    def augmenting_path(self, start_pool: Pattern) -> list[Arc]:
        """Find a path from a pool to a source with unmet quota using breadth-first search.

        Each arc after the first reroutes its pool's flow away from the previous arc's source.
        """
        frontier = {
            source: [(start_pool, source)]
            for source in start_pool
            if source not in self._closed
        }
        visited = set(frontier)
        while frontier:
            max_deficit_source = max(frontier, key=lambda source: self._lacking[source])
            if self._lacking[max_deficit_source]:
                return frontier[max_deficit_source]
            paths, frontier = frontier, {}
            for source, path in paths.items():
                for neighbour, pools in self._detours[source].items():
                    if neighbour in visited or neighbour in self._closed:
                        continue
                    while pools and not self._drawn[pools[-1], source]:
                        pools.pop()
                    if pools:
                        visited.add(neighbour)
                        frontier[neighbour] = [*path, (pools[-1], neighbour)]
        self._closed |= visited
        return []

    def augment(self, path: list[Arc], capacity: int) -> int:
        """Push as many tokens as the path allows, up to ``capacity``, and return the amount."""
        reverse_arcs = [
            (pool, source) for (_, source), (pool, _) in zip(path, path[1:])
        ]
        target = path[-1][1]
        amount = min(
            capacity, self._lacking[target], *(self._drawn[arc] for arc in reverse_arcs)
        )
        for pool, source in path:
            if not self._drawn[pool, source]:
                for neighbour in pool:
                    self._detours[source].setdefault(neighbour, []).append(pool)
            self._drawn[pool, source] += amount
        for arc in reverse_arcs:
            self._drawn[arc] -= amount
        self._lacking[target] -= amount
        return amount
