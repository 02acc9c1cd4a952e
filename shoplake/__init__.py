"""shoplake: Spark-native clickstream and e-commerce analytics.

The library is a set of column expressions (``shoplake.functions``), DataFrame
operators (``shoplake.operators``), readers and writers (``shoplake.sources``),
batch jobs built from them (``shoplake.plans``) and Structured Streaming jobs
(``shoplake.streaming``).  Every job takes a SparkSession and a folder of
Parquet tables and returns a DataFrame; Catalyst plans the work.
"""

__version__ = "0.1.0"
