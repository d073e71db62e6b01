"""Structured Streaming jobs that update tables incrementally as visits and corrections arrive.

Each run processes the data that has arrived since the last run with the same `output_dir`, in bounded micro-batches,
and returns the resulting table. An interrupted run resumes from its checkpoint. Visits can be entered years
late, so no job uses a watermark or drops late data.
"""
