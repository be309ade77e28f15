"""Reports. Those that take a `location` can read either a built warehouse or the raw tables."""
