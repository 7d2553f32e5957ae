"""The batch build: model definitions, execution order and data tests."""
