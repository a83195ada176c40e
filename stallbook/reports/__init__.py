"""The management report pages: overview, products, geography, listings and quadrant."""
