"""Atomic publishing of results, so readers never see a partial change."""
