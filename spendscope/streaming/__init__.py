"""Structured Streaming jobs over a landing folder of raw billing files.

Each job reads new files as they land (declared schema, oldest first),
keeps its progress and state in a checkpoint folder, and writes to a sink
that is exactly-once on restart: the file sink's commit log, or sinks
keyed by micro-batch id that readers de-duplicate.
"""
