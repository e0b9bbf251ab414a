"""paddock: motor-racing results analytics on Spark.

Every operator is a DataFrame -> DataFrame function that answers for all
seasons, drivers and teams at once; a single season or driver is a filter on
top. Modules:

- ``sources``    typed scans of the stored tables and the landed timing feed, sinks
- ``functions``  column expressions: points scales, exact rounding, duration parsing
- ``operators``  season reports, careers, performance indices, timing, ingest,
                 catalog, features and models
- ``plans``      end-to-end jobs that take ``(spark, table_dir)``
- ``streaming``  the continuous feed catch-up
"""

__version__ = "0.1.0"
