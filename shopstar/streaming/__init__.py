"""Structured Streaming jobs: file-triggered ingestion and continuously maintained tables.

Every job keeps its progress in a checkpoint folder and writes through an idempotent sink, so
a stop at any point followed by a restart processes each input file exactly once.
"""
