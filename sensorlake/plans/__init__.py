"""Runnable jobs: each takes (spark, tables_root) and returns a DataFrame.

``tables_root`` is the folder holding the topic and the stored tables as
Parquet (``<root>/<table>.parquet``).
"""
