"""Structured Streaming jobs that update tables incrementally as files arrive in an inbox folder.

Source rows can arrive arbitrarily late, so a watermark could never safely evict state. State is
therefore stored in partitioned tables instead of executor memory. Each micro-batch runs as a batch
job that reads only the affected partitions, with adaptive query execution to handle skewed keys.

Each ``start_*`` function starts a stream on an inbox. Each ``stream_*`` job replays a source table
through that stream, restarting it after each file delivery, and returns the resulting table.
"""
