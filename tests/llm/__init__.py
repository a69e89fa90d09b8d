"""Tests for the training-data operators. All text generated by these tests is synthetic."""
