"""DataFrame transformations. They take no paths and expect inputs to match the declared schemas."""
