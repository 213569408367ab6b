"""Readers for raw source data, and storage for results."""
