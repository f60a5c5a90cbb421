"""Reusable DataFrame -> DataFrame steps: trims, versions, merges, checks, reshaping."""
