"""tidelog: change-data-capture logs turned into queryable tables, on Spark.

The library reads change events landed as JSON lines (or straight from
topics), keeps their raw history in bronze tables, and applies inserts,
updates and deletes to current-state tables in batch or with Structured
Streaming, correctly when events arrive late, twice or out of order.  It also
derives change events from table snapshots, lands topic records as
time-partitioned JSON lines, loads only new rows into keyed tables and
generates repeatable synthetic sales data.
"""

__version__ = "0.1.0"
