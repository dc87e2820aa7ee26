"""Model preparation, model zoo and evaluation on MLlib."""
