"""DataFrame transformations. A *layer* is a DataFrame with a geometry column."""
