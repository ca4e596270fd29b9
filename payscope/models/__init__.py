"""Models trained on salary data: factor effects, pay tiers and predictions."""
