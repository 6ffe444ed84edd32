"""Idempotent batch jobs that read inputs and write to the warehouse."""
