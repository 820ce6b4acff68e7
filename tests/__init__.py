"""Tests for the exosift library."""
