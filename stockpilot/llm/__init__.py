"""Operators for preparing training text and vectors.

Quality and toxicity scoring, decontamination, personal data, near duplicates,
URL rules, token counts, source mixing and compressed token files. Every module
offers an operator over DataFrames of any size and a thin job
``name(spark, folder)`` that applies it to the tables of a folder.
"""
