"""Predefined jobs that take a session and an input table directory and return a DataFrame.

Additional parameters are keyword-only and have defaults. Jobs that write tables use the given
`warehouse`, defaulting to a new one in the session's shared directory. Jobs that publish use the
given `database`, defaulting to the one in the session config.

The ``sql`` directory contains independent DuckDB reference queries for the expected results.
"""
