"""Jobs: the operators composed into the queries a data team runs.

``candlewick.plans.batch`` holds one function per query, each taking a
SparkSession and the folder of input tables and returning a DataFrame.
``candlewick.plans.jobs`` holds the long-running and writing entry points.
"""
