"""The named queries. Each takes a session and the folder that holds the input tables.

A module's ``_sql`` neighbour states the same results independently in DuckDB SQL, where SQL can;
the tests compare the two. Queries that write tables or models put them in a new subfolder of the
cluster's shared folder; call the job behind them to choose the place yourself.
"""
