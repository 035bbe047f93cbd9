"""DataFrame transformations that make up the audit pipeline."""
