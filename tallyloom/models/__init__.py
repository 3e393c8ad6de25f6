"""Model training, selection, persistence and inference.

Labelled DataFrames have a ``features`` array of doubles and an integer ``label``. Fitted
classifiers are ``pyspark.ml`` models that take raw features and add ``probability`` and
``predicted`` columns.
"""
