"""Brute-force reference implementations of the graph algorithms, using sets and dictionaries."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import cache
from itertools import combinations


class Graph:
    def __init__(self, edges: Iterable[tuple]) -> None:
        self.edges = {(citing, cited) for citing, cited in edges if citing != cited}
        self.vertices = {vertex for edge in self.edges for vertex in edge}
        self.cites = defaultdict(set)
        self.cited_by = defaultdict(set)
        self.neighbours = defaultdict(set)
        for citing, cited in self.edges:
            self.cites[citing].add(cited)
            self.cited_by[cited].add(citing)
            self.neighbours[citing].add(cited)
            self.neighbours[cited].add(citing)

    @staticmethod
    def distances(source, adjacency: dict, max_depth: float = float("inf")) -> dict:
        depths, queue = {source: 0}, [source]
        for vertex in queue:
            for neighbour in adjacency[vertex] if depths[vertex] < max_depth else ():
                if neighbour not in depths:
                    depths[neighbour] = depths[vertex] + 1
                    queue.append(neighbour)
        return depths

    def random_walk(self, seeds: set, iterations: int) -> dict:
        scores = dict.fromkeys(seeds, 1 / len(seeds))
        for _ in range(iterations):
            next_scores = defaultdict(float)
            for vertex, score in scores.items():
                for cited in self.cites[vertex]:
                    next_scores[cited] += 0.85 * score / len(self.cites[vertex])
            restart_mass = (1 - sum(next_scores.values())) / len(seeds)
            for seed in seeds:
                next_scores[seed] += restart_mass
            scores = next_scores
        return dict(scores)

    def hubs_and_authorities(self, iterations: int) -> tuple[dict, dict]:
        def propagate_and_normalize(scores: dict, adjacency: dict) -> dict:
            sums = {
                vertex: sum(scores[neighbour] for neighbour in adjacency[vertex])
                for vertex in self.vertices
            }
            total = sum(sums.values())
            return {vertex: value / total for vertex, value in sums.items()}

        hubs = dict.fromkeys(self.vertices, 1.0)
        for _ in range(iterations):
            authorities = propagate_and_normalize(hubs, self.cited_by)
            hubs = propagate_and_normalize(authorities, self.cites)
        return hubs, authorities

    def components(self, isolated_vertices: Iterable = ()) -> dict:
        component_by_vertex = {}
        for vertex in self.vertices | set(isolated_vertices):
            if vertex not in component_by_vertex:
                members = frozenset(self.distances(vertex, self.neighbours))
                component_by_vertex.update(
                    dict.fromkeys(members, (min(members), len(members)))
                )
        return component_by_vertex

    def cycle_groups(self) -> dict:
        scc_by_vertex = {}
        for vertex in self.vertices:
            if vertex not in scc_by_vertex:
                members = (
                    self.distances(vertex, self.cites).keys()
                    & self.distances(vertex, self.cited_by).keys()
                )
                scc_by_vertex.update(
                    dict.fromkeys(members, (min(members), len(members)))
                )
        return {vertex: scc for vertex, scc in scc_by_vertex.items() if scc[1] > 1}

    def generations(self, source) -> list[tuple]:
        depths = self.distances(source, self.cited_by)
        return [
            (
                vertex,
                depth,
                min(
                    (
                        cited
                        for cited in self.cites[vertex]
                        if depths.get(cited) == depth - 1
                    ),
                    default=None,
                ),
            )
            for vertex, depth in depths.items()
        ]

    def path_counts(self) -> dict:
        scc_by_vertex = self.cycle_groups()
        dag = Graph(
            edge
            for edge in self.edges
            if scc_by_vertex.get(edge[0], 0) != scc_by_vertex.get(edge[1], 1)
        )

        @cache
        def count_paths(vertex, direction: str) -> int:
            return (
                sum(
                    count_paths(neighbour, direction)
                    for neighbour in getattr(dag, direction)[vertex]
                )
                or 1
            )

        return {
            edge: float(
                count_paths(edge[0], "cited_by") * count_paths(edge[1], "cites")
            )
            for edge in dag.edges
        }

    def core_numbers(self) -> dict:
        cores, remaining, k = {}, set(self.vertices), 1
        while remaining:
            peeled = {
                vertex
                for vertex in remaining
                if len(self.neighbours[vertex] & remaining) <= k
            }
            cores.update(dict.fromkeys(peeled, k))
            remaining -= peeled
            k += not peeled
        return cores

    def modularity(self, community: dict) -> float:
        symmetric_edges = [
            (vertex, neighbour)
            for vertex in self.vertices
            for neighbour in self.neighbours[vertex]
        ]
        n_internal = sum(
            community[vertex] == community[neighbour]
            for vertex, neighbour in symmetric_edges
        )
        volumes = Counter(community[vertex] for vertex, _ in symmetric_edges)
        return n_internal / len(symmetric_edges) - sum(
            (volume / len(symmetric_edges)) ** 2 for volume in volumes.values()
        )


def compute_overlaps(
    sets: dict[object, set], min_shared: int, min_jaccard: float
) -> list[tuple]:
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    return [
        (a, b, len(sets[a]), len(sets[b]), n_shared, n_shared / n_union)
        for a, b, n_shared, n_union in pairs
        if n_shared >= min_shared and n_shared / n_union >= min_jaccard
    ]
