"""DataFrame-to-DataFrame steps of the reconciliation."""
