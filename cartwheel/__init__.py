"""cartwheel: market-basket analytics for multi-tenant order data on Spark.

Resolves raw order lines to catalogue items, builds baskets over trailing
windows, mines frequent itemsets and co-purchase rules, attributes them to
merchants with search keywords, and publishes them to rotating serving slots.
"""
