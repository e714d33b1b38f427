"""The star schema: transformations from raw rows to reports, dimensions, facts and the density mart."""
