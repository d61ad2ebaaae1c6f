"""Binary graph labelling by minimum cut, computed with Dinic's maximum-flow algorithm."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def solve_min_cut(
    node_scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labelling, breaking ties in favour of the fewest true nodes.

    A node with a positive score costs that score if labelled false, and one with a negative score costs its absolute
    value if labelled true: these are the capacities from the source and to the sink. An edge (u, v, weight) costs its
    weight if the labels of u and v differ.
    """
    source = len(node_scores)
    sink = len(node_scores) + 1
    residual: list[dict[int, int]] = [{} for _ in range(len(node_scores) + 2)]
    terminal_edges = (
        (node, source if score > 0 else sink, abs(score))
        for node, score in enumerate(node_scores)
    )
    for u, v, capacity in (*terminal_edges, *edges):
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    while sink in (levels := _compute_bfs_levels(residual, source)):
        _push_blocking_flow(residual, levels, source, sink)
    return [node in levels for node in range(len(node_scores))]


def _compute_bfs_levels(residual: list[dict[int, int]], source: int) -> dict[int, int]:
    """Return the BFS level of every node reachable from the source in the residual graph."""
    levels, queue = {source: 0}, [source]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in levels:
                levels[neighbour] = levels[node] + 1
                queue.append(neighbour)
    return levels


def _push_blocking_flow(
    residual: list[dict[int, int]], levels: dict[int, int], source: int, sink: int
) -> None:
    level_graph = {
        node: [v for v in residual[node] if levels.get(v) == level + 1]
        for node, level in levels.items()
    }
    path = [source]
    while path:
        node = path[-1]
        if node == sink:
            edges = list(zip(path, path[1:]))
            flow = min(residual[u][v] for u, v in edges)
            for u, v in edges:
                residual[u][v] -= flow
                residual[v][u] += flow
            path = [source]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
