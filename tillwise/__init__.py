"""tillwise: online-shop analytics as composable Spark DataFrame operators.

Order lines, products and customers go in; sales KPIs, weekly forecasts with
prediction bands, customer value segments, product rankings, repeat-purchase
opportunities and revenue-weighted keywords come out, all as of a chosen
instant.  Every operator is a plain function over DataFrames so Catalyst can
plan, prune and push down the whole chain.
"""

__version__ = "0.1.0"
