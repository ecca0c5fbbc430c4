"""Batch jobs. Each reads its input, applies operators and writes its output idempotently."""
