"""Brute-force reference implementations for verifying the distributed algorithms."""

from collections import defaultdict
from collections.abc import Iterable, Mapping


def components(groups: Iterable[Iterable]) -> set[frozenset]:
    """Return the connected components formed by merging all groups that share a member."""
    merged = {}
    for group in groups:
        component = frozenset().union(
            *(merged.get(member, {member}) for member in group)
        )
        merged.update(dict.fromkeys(component, component))
    return set(merged.values())


def greedy_cover(subsets: Mapping[int, set], percent: int) -> list[tuple]:
    """Run greedy set cover and return ``(pick_no, member, gained, covered)`` for each pick."""
    universe, covered, picks = set().union(*subsets.values()), set(), []
    while 100 * len(covered) < percent * len(universe):
        best = min(
            subsets, key=lambda member: (-len(subsets[member] - covered), member)
        )
        gained = len(subsets[best] - covered)
        covered |= subsets[best]
        picks.append((len(picks) + 1, best, gained, len(covered)))
    return picks


def group_by_key(pairs: Iterable[tuple]) -> dict[object, set]:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups
