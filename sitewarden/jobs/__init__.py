"""Batch jobs. Each reads an input directory, writes tables to an output directory and is safe to rerun."""
