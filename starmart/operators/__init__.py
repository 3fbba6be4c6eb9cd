"""Reusable DataFrame operators of the warehouse."""

from starmart.operators.joins import bounded_broadcast
from starmart.operators.keys import dense_key, extend_keys

__all__ = [
    "bounded_broadcast",
    "dense_key",
    "extend_keys",
]
