"""Preparing text for language-model training: filtering, deduplication, mixing, packing, sharding.

Every operator is a function from DataFrames to a DataFrame and works on
tables with any further columns.  The modules ending in a function that takes
``(spark, data_dir)`` also apply the operator to the ``documents``, ``pages``,
``conversations`` or ``embeddings`` table of a folder.
"""
