"""Column functions: text patterns, JSON wire lines and UTC time formatting."""
