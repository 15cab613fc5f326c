"""Preparation of language-model training text: scoring, filtering, deduplication, packing and sharding.

Every module holds one operator with a general interface over DataFrames, and
one thin job taking ``(spark, folder)`` that applies it to a whole table.
"""
