"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames with its own general interface,
and a job ``job(spark, data_dir) -> DataFrame`` that applies it to a stored
table with production parameters.
"""
