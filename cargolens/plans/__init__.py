"""Whole jobs: read the tables in a folder, run the operators, return a DataFrame.

Each job takes ``(spark, tables_dir)`` plus keyword parameters with the
defaults a standing report uses, so it can be scheduled as is.
"""
