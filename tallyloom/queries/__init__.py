"""Named queries over a warehouse directory. Each is a function of ``(spark, data_dir)``.

Where a query can be expressed in SQL, the ``<NAME>_SQL`` constant after it holds the DuckDB
equivalent, over views named after the tables. This reference SQL is written for clarity rather
than scale, and the tests compare the two results.
"""
