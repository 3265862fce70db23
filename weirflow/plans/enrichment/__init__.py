"""Enrich user actions (*facts*) with session, campaign attribution, customer and product data."""
