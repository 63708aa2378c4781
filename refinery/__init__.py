"""Refinery: trustworthy analytics tables from polled JSON feeds, on Spark.

Layers: ``sources`` (landed tables, HTTP fetch, JSON parsing, catalog tables,
the run log), ``operators`` (version ranking, validation, marts, joins,
history, sketches), ``plans`` (the bronze, silver and gold jobs and the
reports built on them) and ``streaming`` (the same jobs as Structured
Streaming queries). ``functions`` holds the shared column expressions.
"""
