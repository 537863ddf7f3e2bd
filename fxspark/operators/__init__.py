"""Transformations from DataFrames to DataFrames.

Parameter names tell what an operator expects:

- ``raw``: deliveries as sent, with ``base``, ``date`` as text, ``quote`` and ``rate``.
- ``valid``: deliveries that passed validation; ``date`` is typed, and keys may repeat.
- ``rates``: clean rates, one row per base, quote and date.
- ``analysis``: clean rates with their one-record and seven-record changes.
- ``latest``: the newest ``analysis`` row of each pair.

Any one key may hold a large share of the raw deliveries, so those are only ever aggregated,
with partial results combined before the shuffle. Once clean, a pair has at most one row per
calendar day, which is what makes a window over a pair safe at any volume.

Operators are lazy unless their documentation says that they run jobs.
"""
