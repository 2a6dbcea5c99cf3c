"""Generic DataFrame operators: transforms, sinks, checks and estimators.

They take column names as arguments, so they work on any table.
"""
