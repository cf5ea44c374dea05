"""Models of email reading behaviour. Results are deterministic for the same input data."""
