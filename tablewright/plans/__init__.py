"""The named jobs: one function of ``(spark, source_dir)`` per report or load."""
