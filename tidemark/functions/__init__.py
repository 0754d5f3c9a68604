"""Column expressions used by the jobs; all but the similarity score run inside the JVM."""
