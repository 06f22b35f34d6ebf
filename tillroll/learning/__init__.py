"""Machine learning models for customers, products and remarks, evaluated on held-out data."""
