"""demandcast: monthly demand forecasting and price-policy analysis on Spark.

Every operator takes and returns a Spark DataFrame. Series are keyed by
columns (a district by default), so one job handles any number of series.
"""

__version__ = "0.1.0"
