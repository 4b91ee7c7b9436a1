"""Structured Streaming jobs that update tables incrementally as new files arrive.

Rows can arrive years late and must never be dropped, so no job sets a watermark. Results are
independent of arrival order, batch size and restarts.
"""
