"""Data quality audits that validate source data and reconcile row counts from the raw layer to the mart."""
