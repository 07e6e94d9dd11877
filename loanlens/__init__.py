"""Loan book analytics and default prediction on Spark.

``functions``  column expressions
``operators``  DataFrame-to-DataFrame building blocks
``sources``    readers, writers and stored tables
``models``     feature preparation, training and model storage
``plans``      batch jobs, each called as ``job(spark, source)``
``streaming``  jobs that incrementally update stored tables as files arrive
"""

__version__ = "0.1.0"
