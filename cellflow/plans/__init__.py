"""Jobs that chain operators through written tables, and every query as a function of
``(spark, data_root)`` reading the input tables stored under that root."""
