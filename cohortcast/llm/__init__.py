"""Preparing text corpora for language-model training: cleaning, deduplication, selection and packing.

Every module holds one operator with a general interface over DataFrames and,
beside it, the job that applies the operator to a folder of tables.
"""
