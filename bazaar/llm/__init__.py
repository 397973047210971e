"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface, and one job function
``(spark, folder) -> DataFrame`` that applies it to the corpus tables of a folder.
"""
