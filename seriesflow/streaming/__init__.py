"""Incremental forms of the jobs under Structured Streaming.

Each job reads a table as a file stream and applies every micro-batch with
``foreachBatch``: the batch's rows are merged into the store, and only the point-days
the batch touched are recomputed. Progress is kept in a checkpoint folder; a batch id
the store has already applied is skipped, so a replayed micro-batch changes nothing.
There is no watermark: late and corrected data is always applied, never dropped.
"""
