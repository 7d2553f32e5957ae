"""Data-driven attribution, scoring and segmentation models."""
