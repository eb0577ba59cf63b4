"""DataFrame transformations shared by the jobs, analytics and streams."""
