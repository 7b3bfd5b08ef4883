"""Batch jobs, organized into one module per subject area.

A *job* has a verb name, takes input and output paths, and returns the data it wrote. A *query* is
named after its result and takes ``(spark, data_dir)``: it runs with default settings on the tables
in that directory and writes to a new run directory. Each ``*_sql`` module reimplements its sibling
module's queries in DuckDB SQL to validate their results independently.
"""
