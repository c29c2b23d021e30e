"""feedwright: turn delimited consultation feeds into clean, queryable tables with Spark.

Operators are plain ``DataFrame -> DataFrame`` functions built from built-in
Spark expressions; :mod:`feedwright.plans` composes them into batch loads with
durable state and :mod:`feedwright.streaming` runs the same load as a stream.
"""

__version__ = "0.1.0"
