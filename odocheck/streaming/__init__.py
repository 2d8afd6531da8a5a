"""Structured Streaming jobs over the arriving driver event log.

Every job reads the log as a file stream, keeps its progress in a
checkpoint folder and writes through an exactly-once sink, so a job that is
stopped and restarted with the same folders neither loses nor repeats
rows.  ``run_*`` helpers start a job, wait until the available input is
processed, and return the sink's result as a batch DataFrame.
"""
