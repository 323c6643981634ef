"""Definitions, dependencies and refresh logic for the shop's data products."""
