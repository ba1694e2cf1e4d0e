"""Feature transformations that compose operators into lazy DataFrames without writing output."""
