"""Queries and jobs, organized by domain.

Each module contains DataFrame transformations and named entry points that apply them to a data
directory. A *query* takes ``(spark, data_dir)``. A *job* also takes an ``output_dir``, writes its
tables there and returns its main result as stored. The ``sql`` directory next to the modules
contains equivalent DuckDB queries used to cross-check the results.
"""
