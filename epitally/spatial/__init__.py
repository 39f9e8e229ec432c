"""Spatial outbreak analysis: neighbouring counties, hotspots and spread chains."""
