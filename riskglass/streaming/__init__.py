"""Structured Streaming jobs that score and explain requests as they arrive.

Each job stores its checkpoint alongside its output and resumes from it with exactly-once semantics.
Requests can be redelivered or arrive arbitrarily late, so no job sets a watermark: previously seen
ids are kept in the RocksDB state store, on disk and distributed across the cluster.
"""
