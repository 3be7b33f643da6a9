"""Build, load, profile and query the star schema."""
