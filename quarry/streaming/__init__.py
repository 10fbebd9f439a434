"""Structured Streaming versions of the reports, over files arriving in a folder."""
