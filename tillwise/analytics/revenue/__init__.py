"""Revenue trends, breakdowns by state and category, and growth drivers."""
