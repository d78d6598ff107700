"""Annotation stages and the Spark-fitted models behind model stages."""
