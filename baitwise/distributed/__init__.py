"""Distributed primitives that stay parallel when data is skewed by study, protein or file."""
