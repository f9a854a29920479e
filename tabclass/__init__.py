"""tabclass: binary classification of large card-payment tables on Spark.

Cleaning, label dictionaries, reproducible splits, logistic regression, a
random forest and a dense network trained across the cluster, evaluation
metrics as grouped aggregates, CSV landing, saved-model scoring and
Structured Streaming jobs over the same tables.
"""

__version__ = "0.1.0"
