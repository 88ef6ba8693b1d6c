"""Structured Streaming jobs that update tables incrementally as logs arrive.

Machines can send duplicate and late lines for hours, and an election audit cannot drop late data,
so no job sets a watermark. State is retained for the lifetime of the election's checkpoint.
"""
