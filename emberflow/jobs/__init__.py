"""Ready-made jobs over a data folder of stored tables.

Each job is a function ``(spark, data_dir) -> DataFrame``. Where a job's result can be stated
in SQL, the module holds that statement beside it as a ``*_SQL`` constant, written for DuckDB
over the same tables, which the test suite compares the job against.
"""
