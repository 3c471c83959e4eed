"""Structured Streaming jobs that incrementally update stored tables.

Each job owns one folder containing its checkpoint and tables. Restarting a job on the same folder
resumes it with exactly-once semantics. No job sets a watermark, so late data is never dropped, and
results do not depend on arrival order or batch boundaries.
"""
