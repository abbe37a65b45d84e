"""Structured Streaming jobs that incrementally maintain a comparison or a replica.

Results do not depend on arrival order, micro-batch boundaries or restarts. Late data is never
dropped, so the jobs set no watermark and their state grows with the number of keys or log
positions seen. State is therefore kept in persisted tables or in RocksDB, never on the heap.
"""
