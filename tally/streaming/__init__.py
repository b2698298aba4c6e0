"""Structured Streaming versions of the counting jobs.

Each job reads a landing table as a file stream. Counts that only grow
(term counts, item support) keep their running aggregate in Spark's state
store and upsert the changed keys; page-view totals, whose copies of a line
always land in one file, are summed per micro-batch and added into the
table; hourly totals use an event-time watermark to close hours. Results
live in versioned Parquet tables (see :mod:`tally.streaming.upsert`) and
progress in a checkpoint folder: a stopped job started again with the same
folders resumes where it stopped, without losing or double-counting lines.
"""
