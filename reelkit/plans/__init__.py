"""Jobs over a folder of raw tables.

Each job is a function ``job(spark, tables_dir, **parameters)`` that reads
the tables it needs from ``tables_dir``, runs its plan on Spark and returns
the result as a DataFrame.  Where the result can be stated in SQL, the
module carries that statement as a constant named after what it computes;
the test suite runs it on DuckDB over the same tables and compares.
"""
