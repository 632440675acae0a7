"""Structured Streaming jobs that update tables incrementally.

Every job takes a streaming DataFrame and returns its running query. None uses a watermark, because rows can arrive
over a year late and must still be processed. Results don't depend on arrival order, batch sizes or restarts.
"""
