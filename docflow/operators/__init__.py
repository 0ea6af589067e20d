"""DataFrame transformations and the persisted tables they maintain."""
