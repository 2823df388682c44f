"""Structured Streaming jobs that process files as they arrive.

Each ``start_...`` function takes streaming DataFrames and a :class:`~.runtime.StreamTarget`, and
returns the running query. No job uses a watermark, so late data is never dropped, and the final
output is independent of micro-batch boundaries, arrival order and restarts.
"""
