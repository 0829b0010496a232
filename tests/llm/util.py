"""Brute-force helpers for the operators' tests."""

from __future__ import annotations


def smallest_reachable(ids, links) -> dict:
    """Component of each id under the given links, by repeated union."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}
