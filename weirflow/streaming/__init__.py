"""Sinks and utilities for starting, resuming and monitoring Structured Streaming queries."""
