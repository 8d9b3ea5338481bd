"""Incremental jobs: Structured Streaming over the arriving tables, and month-by-month merges.

Every job checkpoints its progress in a folder it is given (under the shared
work folder), so a restart resumes where it stopped; outputs are written so that
a replayed micro-batch replaces its own earlier output instead of adding to it.
"""
