"""Tests for the tillstream library."""
