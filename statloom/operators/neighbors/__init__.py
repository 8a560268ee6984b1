"""Nearest-neighbor classification as a spatial join."""
