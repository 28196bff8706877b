"""Column expressions for geometries, measures, projections, topology, tiles, text and numbers."""
