"""Transform the raw export into tables with one row per order."""
