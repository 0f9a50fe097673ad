"""Jobs: each function takes a SparkSession and the folder holding the input
tables (one ``<name>.parquet`` per table) and returns the job's DataFrame.

SQL beside a job states, where plain SQL can, what the job returns;
the tests compare the two on real tables.
"""
