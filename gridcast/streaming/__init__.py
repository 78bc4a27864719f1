"""Structured Streaming jobs that keep scored tables current as feeds publish corrections."""
