"""Readers and writers of the warehouse."""

from starmart.sources.tables import read_source

__all__ = ["read_source"]
