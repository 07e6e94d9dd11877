"""Batch jobs.

Every job is called as ``job(spark, source)`` and returns a DataFrame. ``source`` is a folder of
tables, or the single table that the job reads; see ``loanlens.sources.tables``. Jobs that write
also accept ``output``, which defaults to a new folder in the shared scratch space.
"""
