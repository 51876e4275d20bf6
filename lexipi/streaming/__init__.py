"""Structured Streaming forms of the word-count and tally jobs.

Each job reads a streaming DataFrame, keeps its running values in Spark's
state store (restartable from ``checkpoint``) and returns them as a table once
everything available has been read.
"""
