"""Near-duplicate document detection and removal with MinHash."""
