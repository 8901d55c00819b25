"""The jobs. Each takes a session and its inputs, and returns its result as a DataFrame.

``data`` is a folder of input tables or an ``Inputs``. Jobs that store something also take ``out``,
a folder or a ``Workspace``. Each ``*_sql`` module states its neighbour's results in DuckDB SQL.
"""
