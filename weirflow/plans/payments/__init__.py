"""Payments pipeline: deduplicate resent and corrected records into typed payments, and aggregate them by currency."""
