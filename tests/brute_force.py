"""Pure Python reference implementations of the graph and text algorithms, used to verify the Spark versions."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable

Adjacency = dict[Hashable, set]


def build_adjacency(edges: Iterable[tuple]) -> Adjacency:
    """Build an undirected adjacency map, excluding self-loops."""
    adjacency = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    return adjacency


def search(adjacency: Adjacency, source: Hashable) -> tuple[dict, Counter]:
    """Run BFS from the source and return the distance and shortest-path count for each reachable node."""
    distances = {source: 0}
    path_counts = Counter([source])
    queue = [source]
    for node in queue:
        for neighbour in adjacency.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
            if distances[neighbour] == distances[node] + 1:
                path_counts[neighbour] += path_counts[node]
    return distances, path_counts


def betweenness(adjacency: Adjacency) -> dict:
    """Compute each node's betweenness centrality, normalized by the number of ordered pairs of other nodes."""
    scores = dict.fromkeys(adjacency, 0.0)
    for source in adjacency:
        distances, path_counts = search(adjacency, source)
        dependency_per_path = {}
        for node in reversed(distances):
            successors = [
                neighbour
                for neighbour in adjacency[node]
                if distances[neighbour] > distances[node]
            ]
            dependency_per_path[node] = sum(
                1 / path_counts[succ] + dependency_per_path[succ] for succ in successors
            )
            scores[node] += (
                path_counts[node] * dependency_per_path[node] if node != source else 0
            )
    return {
        node: score / max((len(scores) - 1) * (len(scores) - 2), 1)
        for node, score in scores.items()
    }


def pagerank(nodes: list, adjacency: Adjacency) -> dict:
    """Compute PageRank scores using 20 iterations and a damping factor of 0.85."""
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling = sum(scores[node] for node in nodes if not adjacency[node]) / len(
            nodes
        )
        scores = {
            node: 0.15 / len(nodes)
            + 0.85
            * (dangling + sum(scores[n] / len(adjacency[n]) for n in adjacency[node]))
            for node in nodes
        }
    return scores


def update_labels(edges: Iterable[tuple], labels: dict) -> dict:
    """Propagate labels over (src, dst, weight) edges. Each dst takes its highest-weight label, the smallest on ties."""
    votes = defaultdict(Counter)
    for src, dst, weight in edges:
        votes[dst][labels[src]] += weight
    return {
        node: min((-weight, label) for label, weight in weights.items())[1]
        for node, weights in votes.items()
    }


def within_one_edit(left: str, right: str) -> bool:
    """Return whether the Levenshtein distance between two strings is at most 1."""
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )
