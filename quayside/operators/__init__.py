"""Import pipeline steps, implemented as DataFrame transformations."""
