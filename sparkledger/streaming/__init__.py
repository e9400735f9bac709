"""Structured Streaming jobs that keep reports and the combined ledger current."""
