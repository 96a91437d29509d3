"""Structured Streaming jobs over live follow events and the engagement log.

Every job reads its source with a declared schema, checkpoints its offsets,
and writes each micro-batch's output into a folder named by the batch id, so
a replayed micro-batch rewrites the same output instead of adding to it.
"""
