"""Movie search and recommendation as Spark jobs."""
