"""hiresight: job-posting analytics on Apache Spark, in batch and streaming form.

Sources read posting tables, CSV exports, JSON dumps and broker-style record
streams; operators are pure DataFrame functions; sinks write files and keyed
serving tables; plans are the runnable jobs that tie them together.
"""

__version__ = "0.1.0"
