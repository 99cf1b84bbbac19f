"""End-to-end jobs, each a function of ``(spark, tables_dir)`` returning a DataFrame.

Modules group them by input: ``series``, ``storms``, ``grid``, ``forecasts``,
``training`` and ``scoring``. Most modules also hold ``*_SQL`` constants that
state the same results in plain SQL for testing.
"""
