"""Models trained on web traffic and evaluated on held-out data."""
