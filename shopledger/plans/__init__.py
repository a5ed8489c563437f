"""Named queries over a table location.

Each function takes ``(spark, location)``, reads the tables it needs under their
declared schemas and returns a lazy DataFrame. Fixed report parameters (the
``as_of`` date, search terms, horizons) are keyword defaults. Where the result
can be stated in plain SQL, the module holds that SQL as a constant named after
what it computes; the test suite runs it in DuckDB over the same files and
compares.
"""
