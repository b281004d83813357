"""The jobs, grouped by subject.

A job takes a session and the folder of raw tables and returns a DataFrame. Jobs that store
something also take an output folder. The ``.sql`` file named after a job states its result a
second time, in DuckDB's dialect, and the tests compare the two.
"""
