"""Jobs of the equity panel: each one reads raw tables from a folder and returns a DataFrame.

Modules hold the ``DataFrame -> DataFrame`` transformations of one study
step and thin job functions of ``(spark, data_dir)`` that wire them to the
raw tables and to stage tables.
"""
