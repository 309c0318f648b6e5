"""Streaming queries that keep warehouse tables up to date.

Late data is never dropped, so no stream uses a watermark. Results do not depend on arrival
order or micro-batch boundaries.

Each ``start_...`` function returns the running query. By default it processes all available data
and stops; with ``every="5 minutes"`` it keeps running. When restarted on the same warehouse, it
resumes from its checkpoint.
"""
