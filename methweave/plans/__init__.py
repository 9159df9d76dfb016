"""Predefined queries over a study directory, each a function of ``(spark, study_dir)``.

Where a query can be expressed in SQL, its function is followed by a DuckDB statement named ``<QUERY>_SQL``. This is a
reference implementation written for clarity rather than scale, and the tests validate the Spark results against it.
"""
