"""Approximate aggregations that shuffle bounded-size, mergeable sketches instead of raw keys."""
