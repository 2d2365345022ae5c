"""Whole jobs and queries. Each takes a session and the folder of the raw tables.

A job that writes files takes an ``output_dir`` as well. Without one it writes into a new folder
within the session's shared folder. Beside each module, ``<module>_sql`` states the same results
in plain DuckDB SQL, which the tests compare the jobs with.
"""
