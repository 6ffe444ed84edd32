"""Structured Streaming jobs that ingest all data that has arrived since their last checkpoint.

The jobs use no watermarks, because revisions and late reports must be processed regardless of age.
Results are independent of batch boundaries and arrival order, and batch replays are idempotent.
"""
