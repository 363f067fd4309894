"""Batch ETL jobs: extract polls, transform the logs into the star schema, and load it into a warehouse.

Each module defines functions on DataFrames and stores, followed by job entry points of the form
``job(spark, data_dir)``. A job reads the tables in a data directory, writes only under a new directory in the cluster's
shared directory, and returns a DataFrame.
"""
