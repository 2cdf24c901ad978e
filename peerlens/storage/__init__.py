"""Storage layer: the store, exports and shared scratch space."""
