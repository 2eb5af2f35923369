"""quarry: tabular analytics on Spark.

Data-quality checks and profiles, relational queries and table edits, grouped
and distribution statistics, repeatable sampling, feature pipelines, tuned
MLlib models and stream scoring, all written as DataFrame functions or
``pyspark.ml`` stages so that Catalyst plans the work and executors do it.

Sub-packages:

* ``quarry.sources``    reading and writing tables, files and the catalog
* ``quarry.functions``  column helpers and scalar expressions
* ``quarry.operators``  DataFrame -> DataFrame operators and ML helpers
* ``quarry.streaming``  Structured Streaming sources, sinks and scoring
* ``quarry.plans``      jobs that bind the operators to concrete tables
"""

__version__ = "0.1.0"
