"""Business logic as DataFrame transformations. Storage paths and publishing are handled elsewhere."""
