"""Named jobs: each reads the tables of a data folder and returns its result.

Every job is a function ``(spark, folder) -> DataFrame``.  Jobs with side
effects (sinks) also have a ``run_*`` function that writes the result.
"""
