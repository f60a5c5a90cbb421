"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and the job that
applies it to a folder of tables (``job(spark, tables_dir)``).  Nothing else
in the library imports this package.
"""
