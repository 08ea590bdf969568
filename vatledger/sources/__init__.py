"""Declared schemas and readers for the ledger tables."""
