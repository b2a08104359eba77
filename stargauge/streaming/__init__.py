"""Structured Streaming jobs for incoming files, reviews and ratings.

Each job stores its checkpoint and output under one location, and resumes from there on restart.
Messages may be redelivered or arrive arbitrarily late, so no job sets a watermark: previously seen
IDs are retained in an on-disk RocksDB state store, partitioned by ID.
"""
