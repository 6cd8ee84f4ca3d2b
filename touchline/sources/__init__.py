"""Readers and writers: raw tables with declared schemas, CSV trees, archives, per-league output."""
