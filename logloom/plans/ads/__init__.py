"""Ad insertion jobs: ad break fill and creative delivery."""
