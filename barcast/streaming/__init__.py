"""Incremental and streaming maintenance of the bar, audit, feature and report tables."""
