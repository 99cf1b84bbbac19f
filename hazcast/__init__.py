"""hazcast: flood and cyclone risk analytics on Spark.

The package turns gridded rainfall and storm-track records into daily
regional rainfall series, builds trailing-rainfall and storm features,
trains random-forest classifiers with Spark MLlib, and produces daily risk
scores, alerts, monthly summaries, week-ahead outlooks and risk calendars.

Layout:

* ``functions``  column expressions (parsing, flags, message text, colours)
* ``operators``  DataFrame-to-DataFrame building blocks
* ``sources``    table readers, file listings, sinks and model storage
* ``plans``      end-to-end jobs, each a function of ``(spark, tables_dir)``
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
