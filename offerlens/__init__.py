"""offerlens: promotion attribution and customer segmentation on Spark.

From an offer catalog, customer demographics and an event log of offers sent,
viewed and completed and of purchases, the library works out which offers were
viewed and acted on within their validity window, credits each purchase to at
most one offer, derives per-customer spending and preference features, profiles
their distributions and ranks the demographic segments that favour each kind of
offer.  Every operator is a function from DataFrames to DataFrames; nothing is
collected to the driver beyond a handful of fixed-size values (catalog checks,
model coefficients, cluster centres).
"""

__version__ = "0.1.0"
