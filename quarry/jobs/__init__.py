"""One ``(spark, tables_dir)`` function per report, reading the raw tables of a tables folder."""
