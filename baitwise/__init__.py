"""Protein pull-down analysis on Spark: build matrices, overlaps and networks from peptide reports."""

__version__ = "0.1.0"
