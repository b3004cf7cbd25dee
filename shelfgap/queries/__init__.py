"""Predefined reports and jobs: functions that take a session and an input directory and return a DataFrame.

Those that write output use a new directory under the session's checkpoint directory, and return
the data read back from it. Each module has a companion ``<module>_sql`` that defines the same results in DuckDB
SQL, written independently with joins, as an executable specification for the tests.
"""
