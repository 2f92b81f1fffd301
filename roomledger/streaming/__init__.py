"""Structured Streaming jobs: the daily service table and the request throttle."""
