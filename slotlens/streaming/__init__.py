"""Structured Streaming jobs that clean the booking feed and keep reports current."""
