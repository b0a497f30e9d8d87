"""Complete jobs.

``logtally.plans.jobs`` holds the path-to-path batch jobs (word count, event
count, traffic reports, pair sort).  The other modules hold the named
queries: functions of ``(spark, folder)`` that read the landed tables of one
folder and return the result DataFrame.  A query that delivers files writes
them to a fresh folder under ``spark.checkpoint.dir`` and returns what it
wrote, read back.
"""
