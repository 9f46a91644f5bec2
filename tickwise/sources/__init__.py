"""Readers and writers: the table folder, the append-only landing zone and
archived HTML pages."""

from tickwise.sources.tables import read_table

__all__ = ["read_table"]
