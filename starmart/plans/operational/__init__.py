"""Jobs that validate, load, append to and sample the operational tables."""
