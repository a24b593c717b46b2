"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame that
runs inside Spark tasks, and a job of (spark, folder) that applies it to a
folder's Parquet tables. Nothing else in the library depends on this package.
"""
