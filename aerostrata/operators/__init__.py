"""Generic ``DataFrame`` transformations with no flight or weather logic."""
