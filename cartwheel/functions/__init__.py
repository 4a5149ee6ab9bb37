"""Column-level helpers: exact decimal ratios, tariffs and VAT."""
