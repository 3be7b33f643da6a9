"""Structured Streaming jobs that incrementally update tables as new pages and rows arrive.

Each run processes the data that arrived since the previous run and then exits, so the jobs can be
scheduled. Late data is never dropped, and results do not depend on arrival order or micro-batch
boundaries. To resume from the checkpoint, rerun a job with the same ``output``.
"""
