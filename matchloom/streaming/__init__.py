"""Structured Streaming jobs that incrementally update store tables as files arrive in a source.

By default a job processes all available data, stops, and returns its output table. Rerunning it on the same
store resumes from the checkpoint. Feeds arrive days late and out of order, so no job sets a watermark and
late data is never dropped.
"""
