"""Jobs: each takes ``(spark, source)`` and returns the DataFrame it computes."""
