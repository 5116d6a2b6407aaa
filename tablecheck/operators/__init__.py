"""DataFrame operators.

* ``validation``: evaluate a suite in one pass; failures, reports, summaries,
  verdicts and table-level findings.
* ``prepare``: sentinel filters, de-duplication, null-safe joins with hot-key
  salting, key-cardinality checks, distinct values per key, row identity.
* ``profile``: missing values of both kinds, sentinel variants, approximate
  distinct counts.
* ``labels``: short labels for error codes.
* ``graph``: connected components by iterated joins.
* ``register``: open and closed failures across runs.
"""
