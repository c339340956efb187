"""Models of the marketplace job: staging, marts, dashboard datasets, checks."""
