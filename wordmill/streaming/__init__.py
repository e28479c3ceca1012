"""Streaming jobs over lines and files as they land."""
