"""Descriptive statistics and measures of association for columns, each computed in one scan."""
