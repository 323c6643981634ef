"""Job entry points. Each job takes a SparkSession and an input directory and returns a DataFrame.

``output_dir`` is the warehouse directory. Jobs write their tables there, and sources already
loaded into it take precedence over those in the input directory. If it is omitted, jobs use a
temporary directory under ``spark.checkpoint.dir`` that lasts for the lifetime of the application.
``as_of`` defaults to the current UTC date and ``now`` to the current UTC time.
"""
