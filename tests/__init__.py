"""Tests for the epitally library."""
