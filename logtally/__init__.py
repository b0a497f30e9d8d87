"""logtally: batch and streaming analytics over landed text and log files, on Spark.

The library turns raw lines (traffic records, application logs, free text,
integer pairs) and raw file trees into typed tables, counts, totals and
reports.  Every operator is a plain function from DataFrame to DataFrame built
from Spark's own expressions, so Catalyst plans, prunes, pushes down and
scales the work.

Layout:

* ``logtally.functions``  column expressions (tokens, strict integers, areas, UTC time)
* ``logtally.sources``    readers for tables, text files, file trees and file-store tables
* ``logtally.sinks``      writers for record files, shards, per-area outputs, ordered outputs
* ``logtally.operators``  the table-to-table operators
* ``logtally.plans``      complete jobs: path-to-path jobs and the named queries
* ``logtally.streaming``  Structured Streaming and incremental (restartable) jobs
"""

__version__ = "0.1.0"
