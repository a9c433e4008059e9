"""Batch jobs that read input paths and write only to named subdirectories of an output directory."""
