"""Every job and report, exposed as a function of ``(spark, folder)`` over a snapshot of a network's tables.

A snapshot is a read-only folder with one ``<table>.parquet`` per table. Jobs that modify a table
run on a copy in the shared scratch folder and return the data they wrote there.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL, used as a reference in tests.
"""
