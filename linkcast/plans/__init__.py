"""Ready-to-run jobs and reports. Each takes a Spark session and a data directory.

Jobs that write data also take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Where a result can be expressed in SQL, the job's companion ``_sql``
module holds the equivalent DuckDB query, and the tests compare the two.
"""
