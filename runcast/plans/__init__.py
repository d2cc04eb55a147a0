"""Query entry points. Each query takes ``(spark, data_dir)`` and returns a DataFrame."""
