"""The sales mart: dimension tables, per-marketplace sales lines and the derived fact tables."""
