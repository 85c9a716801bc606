"""Corpus preparation for language-model training: one module per operation.

Every operation takes DataFrames and returns a DataFrame; `queries` applies
them to a folder of tables.
"""
