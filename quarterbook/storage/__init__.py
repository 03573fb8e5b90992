"""Storage for intermediate results, published outputs and the warehouse."""
