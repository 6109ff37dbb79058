"""Storage for jobs: shared scratch space, CSV folders and incrementally merged tables."""
