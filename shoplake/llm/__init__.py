"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a DataFrame function with its own
parameters, and a job function of ``(spark, tables_dir)`` that applies it to a
whole table.  Nothing outside this subpackage imports it.
"""
