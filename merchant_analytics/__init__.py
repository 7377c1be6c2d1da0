"""Card-payment analytics on Spark: KPIs, merchant trends, profitability, data quality and loads."""

__version__ = "0.1.0"
