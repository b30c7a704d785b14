"""Preparing text for language-model training: scoring, cleaning, deduplicating, mixing and formatting documents.

Every module holds one operator with its own general interface and, for most, a job function
``(spark, source_dir)`` that applies it to a whole source table. Operators that add a column replace one of the same name;
column names that start with two underscores are reserved for their own use.
"""
