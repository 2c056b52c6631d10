"""Reports and batch jobs over the query log, storage tables and ingested feeds.

Each job has a core function over DataFrames and a ``run_<name>(spark,
data_dir)`` entry point that reads the stored tables from ``data_dir`` and
applies the job's default parameters.
"""
