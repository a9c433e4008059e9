"""Core DataFrame transformations.

Most accept ``by``, the grouping column that identifies independent experiments, and process all
groups in a single pass.
"""
