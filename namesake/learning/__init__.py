"""Models and statistics learned from reviewer labels and registry data."""
