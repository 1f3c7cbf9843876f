"""Named jobs: each function takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding the input tables. The ``*_SQL`` constants next
to a job state its result in DuckDB SQL over views named like the tables; the
test suite compares the two.
"""
