"""Structured Streaming jobs that update staging tables, aggregates and alerts as files arrive.

Rows can arrive over six months late, so no stream uses a watermark. Aggregates with low key
cardinality use Spark's state store. Those whose keys grow with the facts are stored in a table.
"""
