"""Readers of delivered price files and the keyed bar table."""
