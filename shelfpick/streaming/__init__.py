"""Structured Streaming jobs that keep tables up to date between batch runs.

Each module provides two entry points. A writer builder takes streams from any source and returns a
writer, to which the caller adds a checkpoint location and a trigger. A streaming job runs that
writer on data that has arrived in ``inbox_dir`` since the last run, and returns the output table.
If ``inbox_dir`` is not set, the job replays the shop's archived tables instead.

No job sets a watermark: log lines can arrive days late, some clocks are off by years, and every
row must be processed regardless of when it arrives.
"""
