"""railtrace: locomotive telemetry analytics on Apache Spark.

Raw device samples become one-minute features per locomotive, which feed
descriptive reports, a three-layer anomaly detector (operating rules, median
absolute deviation, per-locomotive isolation forest) and dashboard queries.
Every operator is a ``DataFrame -> DataFrame`` function.
"""

__version__ = "0.1.0"
