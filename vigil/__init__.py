"""vigil: security analytics on Spark.

Normalises raw audit, syslog, flow and application logs into one event table,
flattens saved scanner reports into finding tables, and runs search, statistics,
investigation, policy and report jobs over the stored tables with DataFrames,
Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"
