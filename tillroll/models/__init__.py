"""Models trained on Spark. Each model is saved, and scoring uses the saved copy."""
