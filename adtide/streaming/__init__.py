"""Restartable streaming jobs over landing folders."""
