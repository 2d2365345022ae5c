"""Structured Streaming jobs that incrementally update tables as rows arrive.

Each job streams the files of one raw table and checkpoints its progress in ``output_dir``. When
restarted with the same folder, it resumes with exactly-once semantics. Late data is always
accepted, so the jobs set no watermark and their state grows with the number of keys.
"""
