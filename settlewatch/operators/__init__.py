"""DataFrame transformations from raw input to gold, and the generic operators they build on."""
