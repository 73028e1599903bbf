"""Seasonal outlier detection for whole series and for sliding windows."""
