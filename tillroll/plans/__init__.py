"""Whole jobs over a folder of tables, one function per report or load, each taking
``(spark, tables_dir)``."""
