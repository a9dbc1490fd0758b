"""The analyses.  Each takes clean DataFrames and returns a DataFrame.

``customers`` is the clean customer table (one current record per customer),
``tx`` the clean transaction table (one current version per purchase).
"""
