"""Predefined jobs: each reads tables from an input directory, applies library transformations and returns the result.

Every job is a function of ``(spark, data_dir)``. Jobs that write tables also take an ``output`` directory, which
defaults to a new one under ``spark.checkpoint.dir``. Rerunning a job on the same output is always safe: batch jobs
are idempotent, and streaming jobs resume from where they stopped.
"""
