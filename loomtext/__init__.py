"""loomtext: declarative text-annotation pipelines on Spark.

Tables are read with Spark, annotated by `pyspark.ml` stages that are plain
column expressions (or Spark-fitted models), and written back with run
metrics. See README.md for the module map.
"""

__version__ = "0.1.0"
