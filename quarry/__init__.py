"""quarry: batch and streaming analytics jobs written as Spark DataFrame operators.

The package is organised by role:

* ``quarry.sources``   – declared schemas, raw-line parsers, readers, writers and versioned tables.
* ``quarry.functions`` – column-level helpers (lenient numbers, token tests, balanced sums, seeded order).
* ``quarry.operators`` – DataFrame -> DataFrame operators grouped by domain.
* ``quarry.streaming`` – Structured Streaming versions of the incremental jobs.
* ``quarry.plans``     – whole jobs and table bindings: each takes ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
