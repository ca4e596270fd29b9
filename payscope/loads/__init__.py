"""Load raw salary data into warehouse tables and maintain those tables."""
