"""Operators that prepare text, page and vector corpora for model training.

Each module holds one operator as plain functions from DataFrames to
DataFrames; ``queries`` applies them to whole tables.
"""
