"""sparkfold: batch and streaming analytics for text corpora and warehouse exports, on Spark.

Every report is a DataFrame plan made of Spark's built-in expressions, so Catalyst
optimises it and the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
