"""DataFrame operators: joins, aggregations and windows, each a
``DataFrame -> DataFrame`` function built from Spark's own operators."""
