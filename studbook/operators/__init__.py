"""Generic DataFrame operators with no breed-specific logic.

All are designed for skewed data, where one key may account for a large share of the rows. They
either aggregate before shuffling or distribute hot keys across many tasks.
"""
