"""starloom: dimensional-warehouse loading and checking on Apache Spark.

The package turns the classic Kimball load procedures (staging upserts,
hash-based change detection, Type 1 and Type 2 slowly changing dimensions,
surrogate keys, point-in-time key lookups, fact merges, integrity checks,
load auditing and access reviews) into DataFrame operators.  Everything is
expressed with the DataFrame API so that Catalyst plans it and the work is
partitioned across a cluster.

Layout:

* ``functions`` -- column expressions (change hashes, quoting, time math).
* ``operators`` -- generic table operators (dedup, keys, SCD, fact merge,
  lookups, checks, audit, access review, marts, reconciliation).
* ``sources``   -- reading, landing and incremental extraction.
* ``streaming`` -- Structured Streaming variants of the loads.
* ``plans``     -- the general-ledger warehouse jobs built from the above.
"""

__version__ = "0.1.0"
