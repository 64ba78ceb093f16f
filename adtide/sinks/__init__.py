"""Warehouse writes: staged tables, report tables and the token ledger."""
