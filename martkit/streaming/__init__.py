"""Marts kept current while their raw input arrives as an append-only stream."""
