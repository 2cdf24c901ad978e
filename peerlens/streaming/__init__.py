"""Structured Streaming jobs that incrementally update tables from live feeds.

Each job accepts a ``trigger_interval`` such as ``"1 minute"``. Without it, the job processes all available
data and stops; on restart, it resumes from its checkpoint. Late data is never dropped.
"""
