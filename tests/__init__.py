"""Tests for the reprobe library."""
