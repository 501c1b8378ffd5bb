"""Predefined reports: functions that take a SparkSession and data directory and return a DataFrame.

Each module has a matching ``<module>_sql.py`` with equivalent queries in plain DuckDB SQL. The
tests compare their results.
"""
