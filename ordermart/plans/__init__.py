"""Warehouse layout, refresh pipelines and report views, composed from the operators."""
