"""DataFrame transformations that build the exception report, from raw logs to formatted output."""
