"""Query functions: each takes ``(spark, root)`` and returns a DataFrame over the tables in
``root`` (``<root>/NAME.parquet``). They only wire readers to operators."""
