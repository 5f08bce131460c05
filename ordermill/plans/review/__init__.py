"""Predict an order's review score (1 to 5) from features available at delivery time."""
