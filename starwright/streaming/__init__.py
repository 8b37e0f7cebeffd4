"""Incremental loads. Each call processes the available data and stops; the next call resumes from the checkpoint.

Events can arrive weeks late and none may be dropped, so watermarks can't be used to close windows. To avoid unbounded
growth of Spark's state store, each load merges its micro-batches into the target table, which serves as the state.

A load's ``log`` is a stream of either raw JSON lines, from ``feeds.read_log_stream``, or parsed events.
"""
