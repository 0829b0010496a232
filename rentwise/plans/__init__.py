"""Reports and building-block queries over the rental tables.

Functions take DataFrames (or a :class:`~rentwise.sources.RentalTables`) and
return DataFrames; nothing runs until the caller acts.  Where a query's result
can be stated in SQL, the module keeps that statement beside the query as a
``*_SQL`` constant, written for DuckDB over the raw tables; the tests compare
the two.
"""
