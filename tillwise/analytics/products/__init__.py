"""Product analytics: revenue rankings and market basket analysis."""
