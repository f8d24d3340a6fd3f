"""DataFrame-to-DataFrame operators.

Operators are pure: they take DataFrames and parameters and return a lazy
DataFrame.  They do not collect, cache or change session settings.
"""
