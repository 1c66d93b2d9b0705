"""Reports on the star schema, with one package per subject area.

In each package, the ``jobs`` module reads and writes tables. The other modules implement the business
logic as DataFrame transformations.
"""
