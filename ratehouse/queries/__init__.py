"""Entry points that run each job on a dataset: a directory of warehouse tables and pending input in Parquet format.

Each function takes a SparkSession and that directory and returns a DataFrame. The dataset is never modified: jobs
that write operate on a copy in the shared scratch directory and read their results back from there.
"""
