"""The data model: staging, identity, activities, attribution and marts."""
