"""A star-schema warehouse of revenue and expenses for a passenger-transport operator, on Spark."""
