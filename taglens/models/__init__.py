"""Image classifiers for photos, and models trained on tags."""
