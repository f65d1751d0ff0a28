"""Preparing documents and web pages as training data for language models.

``jobs`` has one function ``(spark, root)`` per published table; the other
modules hold the operators behind them, which take and return DataFrames.
"""
