"""Continuous screening of the transaction topic with Structured Streaming."""
