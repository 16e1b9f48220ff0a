"""The reports kept current over a ledger that arrives as a stream of files."""
