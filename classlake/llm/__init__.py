"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and a job
``(spark, data_dir) -> DataFrame`` that applies it to the stored tables.
"""
