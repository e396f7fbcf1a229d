"""Structured Streaming versions of landing and publishing.

Both streams keep an append-only log of what arrived, keyed by request day
and micro-batch, and after each micro-batch rebuild exactly the days (or
weeks) that the batch touched with the same batch code the backfills use.
The result after any arrival order equals one batch run over everything.
"""
