"""What every job needs from its surroundings: a session, shared folders and concurrent steps."""
