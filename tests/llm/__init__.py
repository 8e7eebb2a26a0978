"""Tests for the corpus operators. All texts, addresses, numbers and chat turns are synthetic."""
