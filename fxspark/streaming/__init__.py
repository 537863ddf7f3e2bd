"""Streaming queries that keep warehouse tables up to date.

None of them uses a watermark, because rates and payments must be processed however late they
arrive. All of them resume from a checkpoint inside the warehouse and write idempotently, so
replaying a micro-batch is safe.

Each function starts a query and returns it. By default the query processes all available data
and stops; with a ``trigger_interval``, such as ``"5 minutes"``, it keeps running at that interval.
"""
