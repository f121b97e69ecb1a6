"""DataFrame transformations for loading and matching."""
