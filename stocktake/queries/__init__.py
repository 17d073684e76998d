"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

See ``stocktake.sources.tables`` for the directory layout. Jobs that need files or publish tables run in scratch
directories and return their published output. The ``*_sql`` modules define equivalent DuckDB queries,
and the tests check that both implementations return the same results.
"""
