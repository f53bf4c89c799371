"""Named jobs over the course tables: one function ``(spark, data_dir)`` each."""
