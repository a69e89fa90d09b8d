"""Tests for the studbook library."""
