"""Ready-made jobs.  Each takes a SparkSession and a folder holding the
tables as ``<name>.parquet`` and returns its result as a DataFrame.  Jobs
that save results write them under a fresh folder below the session's
``spark.checkpoint.dir`` and return what they read back."""
