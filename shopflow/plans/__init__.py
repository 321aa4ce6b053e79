"""Runnable jobs: each takes a Spark session and a table folder.

A table folder holds the shop's raw tables as ``<name>.parquet``
(``shop_events``, ``event_messages``, ``event_csv_lines``).  The jobs read
them, compose the operators and return the result as a DataFrame; jobs that
store a table write it under the session's checkpoint folder and return the
stored table.
"""
