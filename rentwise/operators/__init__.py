"""Relational building blocks shared by the reports."""

from rentwise.operators.broadcast import bounded_broadcast
from rentwise.operators.ranking import argmax_with_ties, top_k, top_k_with_ties, top_k_with_ties_per_group
from rentwise.operators.versions import distinct_on, latest_versions

__all__ = [
    "argmax_with_ties",
    "bounded_broadcast",
    "distinct_on",
    "latest_versions",
    "top_k",
    "top_k_with_ties",
    "top_k_with_ties_per_group",
]
