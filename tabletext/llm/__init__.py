"""Operators for preparing language-model training text on Spark.

Each module holds one operator as functions from DataFrames to DataFrames and,
at its end, a query function of ``(spark, folder)`` that applies it to a whole
table.  Nothing else in the library imports this package.
"""
