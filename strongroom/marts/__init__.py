"""Dimensions, facts and reports built from the vault."""
