"""Reusable DataFrame transformations.

``keys`` always names the columns that identify a series, such as ``("terminal_id",)``. An empty
``keys`` means that the table holds a single series.
"""
