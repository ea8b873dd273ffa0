"""Structured Streaming jobs that maintain the mart as deliveries arrive."""
