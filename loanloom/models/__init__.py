"""Credit risk models trained on the mart."""
