"""Brute-force reference implementations of the library's distributed algorithms."""

import csv
import io
import math
import re
import zipfile
from collections.abc import Iterable, Iterator, Mapping


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def closest_spellings(
    queries: Mapping[str, str], candidates: Mapping[str, str]
) -> Iterator[tuple]:
    """Yield each query's closest candidate within edit distance 2, comparing all pairs.

    Both arguments map names to their normalised forms.
    """
    for name, query in queries.items():
        distances = (
            (edit_distance(query, candidate), match)
            for match, candidate in candidates.items()
        )
        distance, match = min(distances, default=(3, None))
        yield (name, match, distance) if distance <= 2 else (name, None, None)


def haversine_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    lon_a, lat_a, lon_b, lat_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term)))
    )


def nearest_neighbours(
    points: Mapping[str, tuple[float, float]], k: int
) -> Iterator[tuple]:
    for name, origin in points.items():
        distances = (
            (haversine_km(origin, point), neighbour)
            for neighbour, point in points.items()
        )
        ranked = sorted(
            (round(km, 9), neighbour, km)
            for km, neighbour in distances
            if neighbour != name
        )
        for rank, (_, neighbour, km) in enumerate(ranked[:k], 1):
            yield name, rank, neighbour, km


def hops(
    origins: Iterable[str], edges: list[tuple[str, str]]
) -> dict[str, tuple[int, str]]:
    """Find each reachable node's hop count and nearest origin by relaxing edges until convergence."""
    shortest = {origin: (0, origin) for origin in origins}
    previous = None
    while shortest != previous:
        previous = dict(shortest)
        for source, target in edges:
            if source in shortest:
                candidate = shortest[source][0] + 1, shortest[source][1]
                shortest[target] = min(shortest.get(target, candidate), candidate)
    return shortest


def _parse_value(text: str, dtype: str) -> object:
    if dtype == "bigint":
        return int(text) if re.fullmatch(r"-?[0-9]+", text) else None
    if dtype == "double":
        return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None
    return text or None
