"""Storage I/O for catalog tables, source CSV files and folders of input tables."""
