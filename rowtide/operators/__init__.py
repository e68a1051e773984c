"""DataFrame transformations. These write only scratch data."""
