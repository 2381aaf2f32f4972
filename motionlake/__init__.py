"""motionlake: a Spark-native lake for motion-sensor recordings.

Devices send recording sessions ("records") of patients ("subjects") as JSON
messages on two feeds, one per record type.  A record holds tasks
(activities), and each task carries accelerometer and gyroscope samples.  A
separate archive holds sensor trials as CSV files.

The package turns those raw inputs into tables and answers questions about
them with DataFrames, Spark SQL functions and Structured Streaming:

* ``sources``   -- readers for feeds, intake requests, the archive and stored tables
* ``functions`` -- column expressions (JSON parsing, integer text, CSV lines, samples)
* ``operators`` -- DataFrame-to-DataFrame building blocks (silver tables, profiles, archive keys)
* ``plans``     -- end-to-end jobs and named queries taking ``(spark, tables_dir)``
* ``streaming`` -- streaming ingest and incrementally maintained tables
"""

__version__ = "0.1.0"
