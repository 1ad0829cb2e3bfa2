"""Working with the cluster: the session, shared folders, intermediate results and small tables."""
