"""Normalization and classification of free-text job titles."""
