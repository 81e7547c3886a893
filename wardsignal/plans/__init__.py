"""Job entry points. Each takes a Spark session and the source location, and returns a DataFrame.

Jobs that write data take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Calling a job may eagerly run Spark jobs to stage intermediate tables.
The ``sql`` directory contains the plain SQL equivalent of each job with exact results.
"""
