"""Structured Streaming jobs that keep the stored tables current as data arrives.

Every job is a ``foreachBatch`` sink over a file stream.  Micro-batch ``k``
reads only committed versions below ``k`` of its stored tables and writes its
changes as version ``k`` (overwriting it), so a batch replayed after a
failure writes exactly what it wrote before, and the final tables do not
depend on how the input was split into batches.  Progress lives in the
query's checkpoint; a restarted job resumes from the first uncommitted batch.
"""
