"""What jobs need from their surroundings: a session, shared scratch space, files and threads."""
