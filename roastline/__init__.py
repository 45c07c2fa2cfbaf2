"""Sales analytics of a coffee roaster on Spark.

Cleans the product catalog, decodes SKUs into attributes and unit weights,
builds the sales fact, splits it by sales channel, rolls it up by month for
the dashboards and fits the linear models behind the wholesale forecast.
"""

__version__ = "0.1.0"
