"""Streaming jobs that update tables incrementally as files arrive.

Every job is called as ``job(spark, source, output)``. It processes the files not yet ingested into
``output`` and returns the stored result; with ``pace=TriggerConfig(every="1 minute")`` it runs
continuously instead. No job uses a watermark, because late data must never be dropped.
"""
