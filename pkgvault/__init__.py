"""pkgvault: maintain and audit binary-package catalogs as Spark tables.

The library keeps the live file listing of many package repositories (the
catalog), a content-addressed blob store, publish requests with their change
lists, a publish journal and build records as DataFrames, and offers
DataFrame-in, DataFrame-out operators over them:

* ``sources``    readers and parsers for raw inputs (change lists, store
                 responses, source manifests, binary package headers, files)
* ``functions``  column expressions shared by the operators
* ``operators``  publish, revert, index, build, audit, dependency-graph and
                 sketch operators
* ``plans``      the entry points (publish, rollback, re-sign, build) and one
                 job per named query, each taking ``(spark, tables_dir)``
* ``streaming``  Structured Streaming versions of the incremental jobs

Every operator handles a whole table of builds or publishes at once; none
collects data to the driver.
"""

__version__ = "0.1.0"
