"""The jobs: each module offers DataFrame-level steps and ``*_job(spark,
data_dir)`` functions that run them over a folder of input tables."""
