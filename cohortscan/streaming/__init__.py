"""The audit kept current while records arrive as a stream of files in arrival order.

Every stream reads a landing folder with Structured Streaming and writes through a
checkpointed ``foreachBatch`` sink whose writes are idempotent per micro-batch: a batch that is
replayed after a failure rewrites exactly what it wrote before, so a restart neither loses nor
repeats rows. State that later rows must update lives either in Spark's state store (streaming
aggregations) or in tables partitioned by a hash bucket of the key, where an upsert rewrites
only the buckets a batch touches.
"""
