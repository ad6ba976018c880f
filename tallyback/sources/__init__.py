"""Input tables, their schemas, and stored stage tables."""
