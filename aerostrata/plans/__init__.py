"""Lazy DataFrame transformations that define each layer, shared by batch jobs, streams and reports."""
