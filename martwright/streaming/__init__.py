"""Structured Streaming jobs that update tables incrementally as files arrive.

They apply the same logic as the batch jobs, one micro-batch at a time. None uses a watermark,
because late-arriving data must never be dropped.
"""
