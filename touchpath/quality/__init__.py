"""Data tests, input audits and output reconciliation."""
