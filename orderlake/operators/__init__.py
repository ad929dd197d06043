"""DataFrame transformations for extracting, cleaning and merging orders, plus shared helpers."""
