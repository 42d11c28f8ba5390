"""Corpus preparation for language-model training: cleaning, de-duplication, scoring, mixing.

Every operator takes DataFrames and returns DataFrames; :mod:`rxstat.llm.jobs` applies
them to the Parquet tables of a folder.
"""
