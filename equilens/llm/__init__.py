"""Operators that clean and describe text collections for training language models.

Each module holds one operator with a general interface on DataFrames, and a
thin job function of ``(spark, data_dir)`` that applies it to the tables
``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``.
"""
