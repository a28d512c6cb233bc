"""Operators that prepare text corpora for language-model training: quality rules, line
and near-duplicate removal, benchmark decontamination, personal data, packing, token
archives, url and license filters, and main-text extraction from web pages.

Each module holds one operator with a general interface on DataFrames, and a short function
``(spark, root)`` that applies it to the tables under ``root``.
"""
