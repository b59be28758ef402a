"""Readers and writers: input tables, published stage tables, CSV exchange
and per-provider / per-company extracts."""
