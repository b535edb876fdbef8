"""Models trained on tick history. Features are point-in-time and never use future data."""
