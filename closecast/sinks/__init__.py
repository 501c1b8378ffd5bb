"""Output sinks: staging tables, daily snapshots, history tables, exports and serving tables.

Writes are atomic: each goes to a new folder and becomes visible only once committed, so a job that
fails midway or loses executors leaves the previous state intact.
Superseded versions are retained until they are expired; see ``retention``.
"""
