"""Structured Streaming jobs over the bar feed and the company-information feed."""
