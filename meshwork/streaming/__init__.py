"""Structured Streaming jobs over arriving edges, points and matrix entries.

Sources are folders of Parquet files read with ``readStream``; every job keeps its progress in a
checkpoint folder, drops repeated deliveries with streaming state, and writes its results either
through Spark's exactly-once file sink or through ``foreachBatch`` into an epoch log whose
folders are named by batch id, so a replayed batch overwrites its own output instead of adding
to it.
"""
