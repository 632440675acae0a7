"""Approximate aggregates, entity resolution and ML models built on the ledger."""
