"""Dataset preparation, training and batch scoring."""
