"""Feature pipelines, tree classifiers and exact evaluation metrics on ``pyspark.ml``."""
