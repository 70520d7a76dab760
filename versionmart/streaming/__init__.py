"""Structured Streaming jobs: landing delivered snapshot rows as they arrive,
and keeping the history current from them."""
