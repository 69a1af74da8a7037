"""Preparation of text corpora for language-model training.

Each module holds one operator on a documents or pages table, with its general
function first and the job over a folder of tables, ``(spark, folder)``, last.
"""
