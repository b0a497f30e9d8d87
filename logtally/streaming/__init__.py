"""Structured Streaming and incremental jobs.

Every job keeps its progress in a checkpoint folder, so it can be stopped at
any point and started again: finished micro-batches are never redone, and an
unfinished one is replayed and rewrites exactly the output it would have
written.  Sources are folders of Parquet files with the landed tables'
schemas; a new file in the folder is new input.
"""
