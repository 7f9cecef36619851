"""Conversion models and analyses for free trials."""
