"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface on DataFrames and a
thin query over the ``documents``, ``embeddings`` or ``conversations`` table.
Nothing else in the package imports this subpackage.
"""
