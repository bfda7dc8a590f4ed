"""Structured Streaming versions of the incremental jobs.

Every stream reads files as they land in a folder, keeps its progress and state in
a checkpoint folder (so a restarted stream neither loses nor repeats input), and
writes either an exactly-once file sink or, through ``foreachBatch``, a table that
each micro-batch replaces idempotently.  The ``start_*`` functions start a query and
return its handle; ``available_now=True`` drains what has landed and stops.
"""

from medledger.streaming.claims import start_claims_bronze

__all__ = [
    "start_claims_bronze",
]
