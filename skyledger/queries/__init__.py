"""Entry points for every job and report, called as ``query(spark, data_dir)`` on a snapshot of the input tables.

A snapshot is a directory with one Parquet file or directory per table; see :class:`snapshot.Snapshot`. Query
parameters are defined in :mod:`.parameters`. Jobs write their output to a new directory in the shared scratch
space and never modify the snapshot.

``sql/`` contains reference implementations in plain DuckDB SQL, written for clarity rather than scale. The tests
compare each query's output with that of its reference SQL.
"""
