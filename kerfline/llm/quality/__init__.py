"""Text quality classification with a sparse ensemble of interpretable rules."""
