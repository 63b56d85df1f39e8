"""Order analytics for online shops, on PySpark.

Builds an order-level fact table from raw orders, items, payments, customers and products, then
derives KPIs, demand forecasts, late-delivery scores, customer segments and buying patterns.
"""

__version__ = "0.1.0"
