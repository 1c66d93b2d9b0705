"""Load raw deliveries into the star schema, then refresh and export derived tables."""
