"""Analyses as DataFrame-in, DataFrame-out functions."""
