"""Boosted-tree forecasters: fitting with early stopping, cards, scoring."""
