"""Structured Streaming versions of the jobs.

None uses a watermark, because late-arriving rows must never be dropped. Each ``start_`` function
takes streaming DataFrames and returns the running query. The corresponding job function runs that
query over the currently available files and returns its output table.
"""
