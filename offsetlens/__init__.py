"""offsetlens: offset logs of streaming jobs as Spark tables and reports.

A log tree holds one directory per job; each small text file records, for one
topic partition, the offset the job has read and the batch time.  The package
turns such trees (on disk, or delivered as a table of files) into typed
commits, reports, audits and histories, and produces reproducible log trees,
all as DataFrame plans that Spark distributes.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
