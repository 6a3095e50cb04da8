"""Business jobs. Each job is a pure function from DataFrames to DataFrames, plus a
``*_query(spark, root)`` form that reads the input tables from a folder."""
