"""Film-rental jobs assembled from the generic operators."""
