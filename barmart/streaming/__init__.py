"""Structured Streaming jobs.

Each ``start_`` function takes a streaming DataFrame and a ``home`` folder for its output and checkpoint, and returns
the running query. Without a trigger ``interval``, the query processes all available data and stops; restarting it
resumes from the checkpoint. Corrections can arrive years late, so no job uses a watermark or drops late data, and
results are independent of arrival order, batch sizes and restarts.
"""
