"""DataFrame operators: plain functions from DataFrames to DataFrames.

Operators compose with ``DataFrame.transform``; entity, period and value
columns are parameters.  Checks come in pairs: one function returns the
offending rows, and a thin wrapper raises when there are any.
"""
