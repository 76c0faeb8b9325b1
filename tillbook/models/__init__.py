"""Models for scoring, estimation, forecasting, segmentation and market basket analysis."""
