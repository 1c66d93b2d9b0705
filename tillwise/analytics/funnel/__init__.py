"""Funnel analysis from session start to purchase."""
