"""Statistical and machine learning models for scoring and segmentation."""
