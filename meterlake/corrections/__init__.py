"""Corrections to historical data: ride-level updates and reissued monthly files."""
