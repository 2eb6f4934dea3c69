"""Reports and models for cuts, readings, machines and calls."""
