"""Feature encoding, models, explainability and run storage, shared by both prediction targets."""
