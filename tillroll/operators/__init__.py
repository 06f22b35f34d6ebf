"""DataFrame-to-DataFrame transformations that write only to scratch storage."""
