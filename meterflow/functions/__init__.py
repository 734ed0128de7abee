"""Column-expression helpers shared by the operators.  Nothing here triggers a job."""
