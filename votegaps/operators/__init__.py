"""DataFrame transformations, from raw log bytes to gaps, runs and audits."""
