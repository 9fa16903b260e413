"""Built-in reports. Each takes a SparkSession and a directory containing the tables in ``sources.tables.SCHEMAS``.

Reports that persist data write to a new directory under ``spark.checkpoint.dir``; call the underlying
job directly to choose the output path. The ``*_sql`` modules contain DuckDB reference queries,
written independently of the Spark plans, that the tests use to validate the reports.
"""
