"""DataFrame-to-DataFrame transformations for catalogue, text, records, positions and tables."""
