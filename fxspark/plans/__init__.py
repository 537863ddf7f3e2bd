"""Batch workflows that take DataFrames and keep warehouse tables up to date.

All workflows are safe to rerun with the same input.
"""
