"""Data sources and sinks: landing directories and lakehouse tables."""
