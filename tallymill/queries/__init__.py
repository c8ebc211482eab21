"""Built-in queries over a directory of Parquet tables. Each takes ``(spark, data_dir)``.

Queries that run a job restore its input files from the archive tables and write its output to
shared scratch storage. Each module has a ``<module>_sql`` counterpart with reference queries in
DuckDB SQL, written for clarity rather than speed. The tests compare the two.
"""
