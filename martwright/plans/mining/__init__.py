"""Data mining models: market basket analysis, buyer prediction, segmentation and forecasting."""
