"""Reusable mart steps: keys, lookups, cleaning, conversion and checks."""
