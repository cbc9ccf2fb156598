"""Models trained on review text and player votes."""
