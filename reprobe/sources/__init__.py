"""Readers for the factory's input tables and writers for job output."""
