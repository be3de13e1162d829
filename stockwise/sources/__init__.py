"""Readers of the input tables and the stored result tables."""
