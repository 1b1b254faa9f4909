"""Sales analytics: the feature base, the tables derived from it, stored totals and reports."""
