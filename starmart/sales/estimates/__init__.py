"""Approximations with known error bounds, and statistical models of historical sales."""
