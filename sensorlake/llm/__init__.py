"""Operators that turn a document table into training data.

Each module holds one operator as functions over DataFrames; `words` and
`scratch` hold what several of them share. `jobs` applies the operators to a
folder of tables.
"""
