"""Column-level building blocks: payload codec expressions and small Arrow UDFs."""
