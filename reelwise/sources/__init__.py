"""Input readers, output publishing and intermediate tables on shared storage."""
