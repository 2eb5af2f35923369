"""Jobs over the project's tables.

Each job takes ``(spark, root)`` where ``root`` is the folder holding one
``<table>.parquet`` per table, reads only the tables it needs and returns a
lazy DataFrame.  Where SQL can state a job's answer, the module keeps that
SQL beside the job as a constant named for what it computes; the tests run it
in DuckDB over the same files and compare.
"""
