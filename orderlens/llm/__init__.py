"""Operators that prepare text corpora for training language models.

Nothing outside this subpackage depends on it.  Every operator takes and
returns DataFrames; the query functions ``(spark, data_dir)`` apply one to a
whole stored table.
"""
