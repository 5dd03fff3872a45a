"""Operations of a training-data pipeline over tables of documents.

Every module holds one operation as a function from DataFrames to a DataFrame,
and a thin ``*_job`` function of ``(spark, data_dir)`` that applies it to the
tables of a folder. Nothing outside this package imports it.
"""
