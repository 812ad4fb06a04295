"""Reports and planning tools built on the models."""
