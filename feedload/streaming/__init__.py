"""Streaming loads: feed files processed as they land, one micro-batch per batch day."""
