"""Tests for the dipwatch package."""
