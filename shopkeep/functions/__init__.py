"""Column expressions and distributed scan helpers shared by the jobs."""
