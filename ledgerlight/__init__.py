"""Customer analytics for a retail shop on Spark.

Order lines are cleaned, priced against each product's first price and rolled
up into invoices; invoices become customer features and recency, frequency,
spend, discount and cancellation scores; the features feed sales and
data-quality reports, clustering and score classifiers.
"""
