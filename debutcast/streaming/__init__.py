"""Structured Streaming jobs.

Each job processes the files that have arrived since its last run, updates its output
table and returns that table. Checkpoints are stored under ``out_dir``, so rerunning
the job with the same ``out_dir`` resumes where it stopped.
"""
