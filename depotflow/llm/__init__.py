"""Operators that prepare text for training language models.

Each module holds one operator: a function over DataFrames with its parameters, and
a thin query of the form ``query(spark, folder)`` that applies it to a whole table.
Intermediate results are tables in the session's shared folder (``spark.checkpoint.dir``),
so a lost executor costs a recomputation and no data.
"""
