"""Marketing analytics: spend, return on spend and channel attribution."""
