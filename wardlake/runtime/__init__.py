"""What every job needs from the cluster: a session, shared files and scratch tables."""
