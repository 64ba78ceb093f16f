"""Readers for landed tables and exports."""
