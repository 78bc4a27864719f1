"""Reading feeds and CSV exports, and writing job tables."""
