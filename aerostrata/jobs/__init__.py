"""Jobs that load and maintain the warehouse, from source files to the mart."""
