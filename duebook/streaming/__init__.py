"""Structured Streaming jobs for arriving ledger records, questions and new accounts."""
