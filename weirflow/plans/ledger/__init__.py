"""Ledger pipeline: load landed JSON transactions into raw, base, staging and customer-day summary tables."""
