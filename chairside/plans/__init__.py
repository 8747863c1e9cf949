"""Batch jobs, one module per business area.

Each job is a function of DataFrames returning one DataFrame; ``run_<job>``
loads the tables the job reads from a folder of Parquet exports and runs it
with its default parameters.
"""
