"""Operators for preparing language-model training data at scale.

Each module holds one operator with a general interface (DataFrame in, DataFrame out) and
one report function of ``(spark, data_dir)`` that applies it to a whole table.
"""
