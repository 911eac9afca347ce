"""Pure DataFrame transformations for the warehouse layers, with no I/O."""
