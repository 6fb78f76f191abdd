"""Dealer master history and point-in-time joins to sales."""
