"""Tests for cartlake."""
