"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator as a ``DataFrame -> DataFrame`` function, with its parameters
as documented constants, and one job function of ``(spark, folder)`` that applies it to a
whole table of the folder.
"""
