"""Listing jobs composed from the operators; each job is a function ``(spark, data_dir)``."""
