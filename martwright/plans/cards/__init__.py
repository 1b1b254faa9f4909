"""Insurance ID card pipeline that builds the 51 printed fields from a table of requests."""
