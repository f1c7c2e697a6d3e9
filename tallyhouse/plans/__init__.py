"""Batch jobs. Each is a function that takes ``(spark, source)`` and returns a DataFrame.

``source`` is anything that :func:`tallyhouse.sources.tables.read_table` accepts. Jobs that write output take a
``target`` directory, which defaults to a new directory in the cluster's shared storage.

In all jobs, strings are compared exactly and ordered by code point, null keys form their own group in reports
and never match in joins, and sums and means ignore nulls. Each ``*_sql`` module contains DuckDB reference
queries for the corresponding job module; the tests compare their results.
"""
