"""loglens: web access-log analytics on Apache Spark.

Raw access-log lines are parsed into a typed request table, stored partitioned
by request month, and analysed with lazy DataFrame operators built from
Spark's own functions.
"""

__version__ = "0.1.0"
