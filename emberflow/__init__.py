"""emberflow: keyed event processing for sensor readings and text on Apache Spark.

Every operator is a plain function from DataFrame to DataFrame built from the DataFrame and
Spark SQL APIs, so the same code plans on a laptop and on a large cluster. Order-sensitive
operators take an explicit order column, because DataFrames carry no arrival order.
"""

__version__ = "0.1.0"
