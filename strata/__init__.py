"""strata: an incremental, layered retail analytics engine on Apache Spark.

Raw order and customer envelopes land as JSON (or as drop tables carrying the
parsed envelopes).  The engine flattens them into append-only bronze tables,
cleanses them into silver tables, lays those out for key lookups and publishes
a per-customer sales summary, plus a set of reports over the same layers.

Packages:
    functions  column expressions (cleansing, text keys, UTC time helpers)
    sources    readers for drop tables, landing lines and stored tables
    operators  reusable DataFrame operators (flatten, first/latest version,
               version history, file layout)
    plans      batch queries over the layers
    streaming  Structured Streaming jobs, sinks and windowed stream reports
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
