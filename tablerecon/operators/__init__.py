"""DataFrame-in, DataFrame-out operators that work on tables with any schema."""
