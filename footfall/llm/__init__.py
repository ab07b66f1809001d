"""Operators that prepare text for training language models.

Each module holds one operator with a general ``DataFrame -> DataFrame``
interface, and a short function of ``(spark, folder)`` that applies it to the
``documents`` table of a folder of Parquet tables.
"""
