"""Data quality checks and profiles that detect data loss or distortion in feature computation."""
