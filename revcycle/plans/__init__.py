"""Silver, gold and report jobs assembled from the operators."""
