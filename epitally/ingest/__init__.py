"""Validate incoming files and merge new, late-arriving and corrected reports into stored tables."""
