"""Composite plans: feature and modelling tables, named jobs and the end-to-end run."""
