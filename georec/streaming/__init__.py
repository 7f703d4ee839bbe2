"""Structured Streaming jobs that incrementally update stored tables.

The jobs do not use watermarks, because trips and ratings must be counted however late they arrive.
"""
