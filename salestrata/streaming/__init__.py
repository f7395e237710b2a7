"""Incremental updates to the data layers using Structured Streaming.

The functions return a ``DataStreamWriter``; the caller sets the checkpoint and trigger. Late data
is always accepted, so there are no watermarks. State is kept in tables, where each micro-batch
reads only the partitions it needs, rather than in a state store that would grow without bound.
"""
