"""Predict an order's delivery duration in days from features available at approval time."""
