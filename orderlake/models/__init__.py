"""Statistical models trained on the stored orders."""
