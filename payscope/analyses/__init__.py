"""Pay statistics and text reports for loaded salary data."""
