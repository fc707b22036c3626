"""Analyses implemented as DataFrame transformations, grouped by domain.

Each domain's `queries` module binds them to a directory of tables, and its `sql` directory
contains the equivalent plain SQL queries.
"""
