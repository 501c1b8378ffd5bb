"""Planning models fitted on historical data: day factors, trends, risks, peer groups and targets.

Every model first aggregates the facts in Spark, then fits on the aggregated table.
"""
