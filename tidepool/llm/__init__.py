"""Operators for preparing language-model training text.

Each module holds one operator with a general interface and, at its end, the
job that applies it to a folder of tables. All of them take DataFrames of any
size, keep every row, and accept further columns: columns whose names an
operator writes itself are replaced, all others pass through.
"""
