"""The analytics, one module per area."""
