"""Structured Streaming variants of the loads.

Each stream reads a source table as it grows and hands every micro-batch to
a ``foreachBatch`` writer that merges it into a published table.  Writers
are idempotent per micro-batch (a re-executed batch is recognised by its
epoch id in the publish log) and their merges are order-insensitive, so a
restart neither loses nor doubles rows.
"""
