"""Preparing text corpora for language-model training, as Spark jobs.

Operators take DataFrames and return DataFrames holding the key column and
their own results, so extra columns of the input never clash with them.
``queries`` applies each operator to the corpus tables with its production
parameters.
"""
