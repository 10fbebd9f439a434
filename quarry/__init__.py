"""quarry: grouped reports over ratings, order lines and blob-storage logs, on Spark.

The package is organised by layer:

* ``functions``  column expressions (amounts, rounding, caller addresses, record fingerprints)
* ``operators``  generic DataFrame -> DataFrame steps (means, totals, top-k, dedup, sessions)
* ``sources``    reading and writing files and tables (CSV, listings, publishing, file loads)
* ``plans``      the domain reports built from the operators
* ``streaming``  the same reports kept current over files arriving as a stream
* ``jobs``       one ``(spark, tables_dir)`` entry point per report, reading the raw tables
* ``commands``   standalone command-line programs that read, compute and publish
"""

__version__ = "0.1.0"
