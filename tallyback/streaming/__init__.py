"""Streaming jobs over the invoice change feed."""
