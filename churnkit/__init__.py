"""churnkit: bank-customer churn preparation, modelling and explanation on Spark.

The package cleans raw customer text columns (disguised nulls, numeric text,
not-a-number spellings), imputes and encodes them into model features, scores
customers with a random forest and explains each score with exact
path-dependent Shapley values. Every step is a DataFrame operator or a
``pyspark.ml`` stage, so the work runs on the cluster and fitted stages can be
saved and reloaded.

Sub-packages:

* ``functions`` - column expressions (token tests, numeric text, hashes).
* ``sources``   - table readers, CSV line parsing and sinks.
* ``operators`` - DataFrame-to-DataFrame operators.
* ``plans``     - ``pyspark.ml`` stages and the end-to-end jobs.
* ``streaming`` - Structured Streaming jobs over arriving score requests.
"""

__version__ = "0.1.0"
