"""Ready-made jobs for two copies of a broadcast listings database.

Every job takes a session and the folder that holds the tables, and returns a DataFrame. Jobs
that write files also take an ``output`` location, by default a new one in the shared folder;
they never overwrite what is there.

Beside each module, a ``*_sql`` module states the same results in DuckDB SQL for the tests.
"""
