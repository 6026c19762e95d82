"""DataFrame transformations. Operators return their results and do not publish output."""
