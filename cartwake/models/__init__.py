"""Model training and scoring on clickstream data."""
