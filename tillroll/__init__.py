"""Retail invoice analytics on Spark: cleaning, customer segmentation, sales marts and streaming."""
