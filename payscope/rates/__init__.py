"""Exchange rates derived from the rate service's response log."""
