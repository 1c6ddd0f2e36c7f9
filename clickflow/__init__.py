"""clickflow: a Spark-native real-time clickstream warehouse.

Operators are ``DataFrame -> DataFrame`` functions over the raw topic rows
(``value, src_part, seq, arrival_ts``).  They run unchanged on batch tables
and, where the semantics allow, on Structured Streaming DataFrames.  The
``plans`` package composes them into the queries and end-to-end jobs, and
``streaming`` + ``sinks`` deliver results with checkpointed, idempotent
micro-batch writes.
"""

__version__ = "0.1.0"
