"""Model training, scoring, outlier detection and explainability."""
