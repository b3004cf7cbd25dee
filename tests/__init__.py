"""Tests for the shelfgap package."""
